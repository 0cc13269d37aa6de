-- uses: model_forecasts, forecast_metrics, model_leaderboard
WITH blends AS (
    SELECT a.model || '+' || b.model AS members, month, a.actual,
        (a.p44 + b.p44) / 2 AS p44, (a.p70 + b.p70) / 2 AS p70
    FROM model_forecasts AS a JOIN model_forecasts AS b USING (employee_id, month)
    WHERE a.model < b.model
    UNION ALL
    SELECT 'all', month, actual, avg(p44), avg(p70) FROM model_forecasts GROUP BY employee_id, month, actual
), monthly AS (
    SELECT members, month, avg(abs(44000 * greatest(p44, 0) + 70000 * greatest(p70, 0) - actual)) AS mae
    FROM blends
    GROUP BY members, month
)
SELECT members, avg(mae) AS mae_cost, model AS best_model, avg(best.mae_cost) AS best_model_mae,
    count(*) AS n_months, count(*) FILTER (mae < best.mae_cost * (1 - 1e-9)) AS months_won
FROM monthly JOIN forecast_metrics AS best USING (month)
WHERE model = (SELECT model FROM model_leaderboard WHERE rank = 1)
GROUP BY members, model
