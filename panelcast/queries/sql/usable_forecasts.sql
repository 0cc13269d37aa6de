-- The employee-months that all five models have finite forecasts for.
SELECT *
FROM (SELECT DISTINCT * FROM tree_forecasts) JOIN (SELECT DISTINCT * FROM neural_forecasts) USING (employee_id, month)
WHERE isfinite(COLUMNS('_p44$|_p70$'))
