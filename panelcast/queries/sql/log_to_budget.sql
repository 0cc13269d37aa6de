-- uses: build_monthly_panel, clean_checkins
WITH forecasts AS (
    SELECT month, 44000 * n44 + 70000 * n70 AS actual,
        coalesce(44000 * avg(n44) OVER recent + 70000 * avg(n70) OVER recent, 0) AS forecast
    FROM build_monthly_panel
    WINDOW recent AS (PARTITION BY employee_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT month, count(*) AS n_employees, sum(actual)::BIGINT AS actual_cost, sum(forecast) AS pred_cost,
    pred_cost - actual_cost AS bias, coalesce(100 * bias / nullif(actual_cost, 0), 0) AS bias_pct
FROM forecasts
WHERE last_day(month) <= (SELECT max(checkin_time)::DATE FROM clean_checkins)
GROUP BY month
ORDER BY month DESC
LIMIT 3
