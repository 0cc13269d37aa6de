SELECT employee_id, (max(month) + INTERVAL 1 MONTH)::DATE AS month, arg_max(department, month) AS department,
    count(*) AS n_months, avg(n44) AS p44, avg(n70) AS p70, 44000 * p44 + 70000 * p70 AS pred_cost
FROM (SELECT * FROM employee_months QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY month DESC) <= 3)
GROUP BY employee_id
