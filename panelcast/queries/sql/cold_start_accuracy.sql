-- uses: forecast_moving_average, lag_features
SELECT (n44_lag_1 IS NOT NULL)::INT + (n44_lag_2 IS NOT NULL)::INT + (n44_lag_3 IS NOT NULL)::INT AS n_lags,
    month, count(*) AS n_rows, avg(abs(pred_cost - actual)) AS mae_cost,
    sqrt(avg((pred_cost - actual) ^ 2)) AS rmse_cost,
    coalesce(100 * sum(abs(pred_cost - actual)) / nullif(sum(actual), 0), 0) AS wape_pct,
    avg(abs(p44 - n44)) AS mae_n44, avg(abs(p70 - n70)) AS mae_n70
FROM (SELECT *, 44000 * n44 + 70000 * n70 AS actual FROM forecast_moving_average)
JOIN lag_features USING (employee_id, month)
GROUP BY 1, 2
