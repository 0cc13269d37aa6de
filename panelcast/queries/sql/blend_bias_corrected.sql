-- uses: model_forecasts, working_calendar
SELECT employee_id, month, working_days,
    coalesce(avg(raw44 - n44) OVER earlier, 0) AS bias44,
    coalesce(avg(raw70 - n70) OVER earlier, 0) AS bias70,
    least(greatest(raw44 - bias44, 0), working_days) AS p44,
    least(greatest(raw70 - bias70, 0), working_days) AS p70,
    44000 * p44 + 70000 * p70 AS pred_cost
FROM (SELECT employee_id, month, n44, n70, avg(p44) AS raw44, avg(p70) AS raw70 FROM model_forecasts GROUP BY ALL)
JOIN working_calendar USING (month)
WINDOW earlier AS (ORDER BY month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
