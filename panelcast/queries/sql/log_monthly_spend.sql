-- uses: employee_days
SELECT employee_id, date_trunc('month', date)::DATE AS month, sum(total_amount) AS total_amount
FROM employee_days
GROUP BY ALL
