-- uses: latest_tree_forecasts
SELECT month, 'm3' AS model, count(*) AS n_employees, sum(forecast) AS pred_cost, avg(forecast) AS mean_pred_cost,
    sum(actual)::BIGINT AS actual_cost, pred_cost - actual_cost AS error_cost,
    CASE WHEN actual_cost > 0 THEN 100 * error_cost / actual_cost END AS error_pct
FROM latest_tree_forecasts
GROUP BY month
