-- uses: daily_rollup
-- Every day of each employee's active span, in their latest known department.
WITH spine AS (
    SELECT employee_id,
        arg_max(department, date) FILTER (department IS NOT NULL) AS department,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM daily_rollup
    GROUP BY employee_id
)
SELECT spine.employee_id, day AS date, spine.department,
    coalesce(total_amount, 0)::DECIMAL(18, 2) AS total_amount,
    coalesce(n_meals, 0) AS n_meals,
    coalesce(n_viet, 0) AS n_viet,
    coalesce(n_chay, 0) AS n_chay,
    coalesce(n_au, 0) AS n_au,
    (eaten.date IS NOT NULL)::INT AS has_checkin
FROM spine LEFT JOIN daily_rollup AS eaten ON eaten.employee_id = spine.employee_id AND eaten.date = day
