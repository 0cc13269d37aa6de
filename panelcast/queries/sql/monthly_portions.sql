-- uses: employee_days
-- The panel's employee-months, once per meal type.
SELECT employee_id, department, date_trunc('month', date)::DATE AS month,
    unnest(['viet', 'chay', 'au']) AS meal_type, unnest([sum(n_viet), sum(n_chay), sum(n_au)])::BIGINT AS eaten
FROM employee_days
WHERE department IS NOT NULL
GROUP BY 1, 2, 3
