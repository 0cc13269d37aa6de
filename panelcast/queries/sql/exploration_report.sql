-- uses: employee_days
SELECT count(DISTINCT employee_id) AS n_employees, min(date) AS first_date, max(date) AS last_date,
    count(*) AS n_grid_rows, avg(has_checkin) AS checkin_rate, coalesce(sum(n_meals), 0)::BIGINT AS n_meals,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend
FROM employee_days
