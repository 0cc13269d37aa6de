-- uses: monthly_portions
WITH forecasts AS (
    SELECT *, coalesce(avg(eaten) OVER recent, 0) AS forecast
    FROM monthly_portions
    WINDOW recent AS (PARTITION BY employee_id, meal_type ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT month, meal_type, count(*) AS n_employees, sum(eaten)::BIGINT AS actual_portions,
    sum(forecast) AS pred_portions, avg(abs(forecast - eaten)) AS mae,
    coalesce(100 * sum(abs(forecast - eaten)) / nullif(sum(eaten), 0), 0) AS wape_pct
FROM forecasts
WHERE month BETWEEN DATE '2026-07-01' AND DATE '2026-09-01'
GROUP BY month, meal_type
