SELECT employee_id, month, department,
    coalesce(avg(n44) OVER own, avg(n44) OVER company, 0) AS dept_enc_n44,
    coalesce(avg(n70) OVER own, avg(n70) OVER company, 0) AS dept_enc_n70
FROM employee_months
WINDOW own AS (PARTITION BY department ORDER BY month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    company AS (ORDER BY month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
