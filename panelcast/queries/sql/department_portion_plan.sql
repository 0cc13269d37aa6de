-- uses: monthly_portions, clean_checkins
WITH forecasts AS (
    SELECT department, meal_type, (month + INTERVAL 1 MONTH)::DATE AS planned,
        avg(eaten) OVER (PARTITION BY employee_id, meal_type ORDER BY month ROWS 2 PRECEDING) AS forecast
    FROM monthly_portions
)
SELECT CASE WHEN grouping(department) = 1 THEN 'company' ELSE 'department' END AS level,
    department, meal_type, planned AS month, count(*) AS n_employees, sum(forecast) AS portions,
    sum(forecast) * CASE meal_type WHEN 'au' THEN 70000 ELSE 44000 END AS revenue
FROM forecasts
WHERE planned = (SELECT date_trunc('month', max(checkin_time)::DATE + 1) FROM clean_checkins)
GROUP BY meal_type, planned, ROLLUP (department)
