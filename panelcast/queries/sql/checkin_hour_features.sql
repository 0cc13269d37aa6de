-- uses: clean_checkins
WITH meals AS (
    SELECT employee_id, date_trunc('month', checkin_time) AS eaten_in, epoch(checkin_time::TIME) / 3600 AS hour
    FROM clean_checkins
), spine AS (
    SELECT employee_id, unnest(generate_series(min(eaten_in), max(eaten_in), INTERVAL 1 MONTH))::DATE AS month
    FROM meals
    GROUP BY employee_id
)
SELECT spine.employee_id, month, count(hour) AS n_meals, avg(hour) AS hour_mean,
    coalesce(stddev_samp(hour), 0) AS hour_std
FROM spine LEFT JOIN meals
    ON meals.employee_id = spine.employee_id AND eaten_in < month AND eaten_in >= month - INTERVAL 3 MONTH
GROUP BY 1, 2
