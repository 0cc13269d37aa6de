-- uses: forecast_metrics
SELECT *, row_number() OVER (ORDER BY mae_cost, model)::INT AS rank,
    row_number() OVER (PARTITION BY family ORDER BY mae_cost, model) = 1 AS best_in_family
FROM (
    SELECT model, CASE WHEN model <= 'm3' THEN 'tree' ELSE 'neural' END AS family, count(*) AS n_months,
        avg(mae_cost) AS mae_cost, avg(rmse_cost) AS rmse_cost, avg(wape_pct) AS wape_pct,
        avg(mae_n44) AS mae_n44, avg(mae_n70) AS mae_n70
    FROM forecast_metrics
    GROUP BY model
)
