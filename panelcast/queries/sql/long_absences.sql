-- uses: employee_days
WITH runs AS (
    SELECT *, sum(has_checkin) OVER (PARTITION BY employee_id ORDER BY date) AS run FROM employee_days
)
SELECT employee_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days
FROM runs
WHERE has_checkin = 0
GROUP BY employee_id, run
HAVING count(*) >= 14
