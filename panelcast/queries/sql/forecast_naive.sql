SELECT employee_id, month, n44, n70,
    lag(n44, 1, 0) OVER history::DOUBLE AS p44, lag(n70, 1, 0) OVER history::DOUBLE AS p70,
    44000 * p44 + 70000 * p70 AS pred_cost
FROM employee_months
WINDOW history AS (PARTITION BY employee_id ORDER BY month)
QUALIFY month BETWEEN DATE '2026-07-01' AND DATE '2026-09-01'
