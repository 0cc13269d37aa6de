-- uses: daily_rollup
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY employee_id ORDER BY date)
            - row_number() OVER (PARTITION BY employee_id, department ORDER BY date) AS run
    FROM daily_rollup
    WHERE department IS NOT NULL
)
SELECT employee_id, row_number() OVER (PARTITION BY employee_id ORDER BY min(date)) AS spell, department,
    min(date) AS first_date, max(date) AS last_date, sum(n_meals)::BIGINT AS n_meals
FROM runs
GROUP BY employee_id, department, run
