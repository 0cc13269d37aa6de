-- uses: model_forecasts
SELECT model, month, count(*) AS n_rows, avg(abs(cost_error)) AS mae_cost, sqrt(avg(cost_error ^ 2)) AS rmse_cost,
    CASE WHEN sum(actual) > 0 THEN 100 * sum(abs(cost_error)) / sum(actual) ELSE 0 END AS wape_pct,
    avg(abs(greatest(p44, 0) - n44)) AS mae_n44, avg(abs(greatest(p70, 0) - n70)) AS mae_n70
FROM model_forecasts
GROUP BY model, month
