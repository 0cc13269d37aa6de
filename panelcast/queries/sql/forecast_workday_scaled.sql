-- uses: working_calendar
SELECT employee_id, month, actual_cost, working_days,
    coalesce(
        sum(actual_cost) OVER own / nullif(sum(working_days) OVER own, 0),
        sum(actual_cost) OVER company / nullif(sum(working_days) OVER company, 0),
        0
    ) AS daily_rate,
    daily_rate * working_days AS pred_cost
FROM (SELECT *, 44000 * n44 + 70000 * n70 AS actual_cost FROM employee_months) JOIN working_calendar USING (month)
WHERE month >= DATE '2025-10-01'
WINDOW own AS (PARTITION BY department ORDER BY month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    company AS (ORDER BY month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY month BETWEEN DATE '2026-07-01' AND DATE '2026-09-01' AND count(*) OVER company > 0
