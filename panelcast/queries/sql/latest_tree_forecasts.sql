-- The priced forecasts of model m3 for the latest stored month.
SELECT DISTINCT employee_id, month, greatest(m3_p44, 0) AS p44, greatest(m3_p70, 0) AS p70,
    44000 * p44 + 70000 * p70 AS forecast, 44000 * n44 + 70000 * n70 AS actual
FROM tree_forecasts
WHERE month = (SELECT max(month) FROM tree_forecasts)
