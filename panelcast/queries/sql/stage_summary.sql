-- uses: daily_rollup, employee_days, build_monthly_panel
WITH stage_rows AS (
    SELECT 'daily' AS stage, employee_id, date, n_meals FROM daily_rollup
    UNION ALL SELECT 'grid', employee_id, date, n_meals FROM employee_days
    UNION ALL SELECT 'monthly', employee_id, month, total_meals FROM build_monthly_panel
)
SELECT stage, count(employee_id) AS n_rows, count(DISTINCT employee_id) AS n_employees,
    min(date) AS first_date, max(date) AS last_date, avg((n_meals > 0)::INT) AS checkin_rate,
    count(*) FILTER (n_meals > 1) AS n_multi_meal, avg((n_meals > 1)::INT) AS multi_meal_share
FROM (VALUES ('daily'), ('grid'), ('monthly')) AS stages (stage) LEFT JOIN stage_rows USING (stage)
GROUP BY stage
