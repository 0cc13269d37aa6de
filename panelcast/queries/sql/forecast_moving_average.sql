SELECT employee_id, month, n44, n70,
    coalesce(avg(n44) OVER recent, 0) AS p44, coalesce(avg(n70) OVER recent, 0) AS p70,
    44000 * p44 + 70000 * p70 AS pred_cost
FROM employee_months
WINDOW recent AS (PARTITION BY employee_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
QUALIFY month BETWEEN DATE '2026-07-01' AND DATE '2026-09-01'
