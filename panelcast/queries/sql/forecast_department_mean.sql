SELECT employee_id, month, n44, n70,
    coalesce(avg(n44) OVER own, avg(n44) OVER company) AS p44,
    coalesce(avg(n70) OVER own, avg(n70) OVER company) AS p70,
    44000 * p44 + 70000 * p70 AS pred_cost,
    count(*) OVER own = 0 AS used_fallback
FROM employee_months
WHERE month >= DATE '2025-10-01'
WINDOW own AS (PARTITION BY department ORDER BY month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    company AS (ORDER BY month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY month BETWEEN DATE '2026-07-01' AND DATE '2026-09-01' AND p44 IS NOT NULL
