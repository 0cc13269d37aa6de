-- uses: clean_checkins
SELECT employee_id, checkin_time::DATE AS date,
    arg_max(department, row_seq) FILTER (department IS NOT NULL) AS department,
    sum(amount)::DECIMAL(18, 2) AS total_amount,
    count(*) AS n_meals,
    count(*) FILTER (meal_type = 'viet') AS n_viet,
    count(*) FILTER (meal_type = 'chay') AS n_chay,
    count(*) FILTER (meal_type = 'au') AS n_au
FROM clean_checkins
GROUP BY 1, 2
