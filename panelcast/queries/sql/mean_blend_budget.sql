-- uses: blend_all_mean
SELECT *, actual_cost > 0 AND abs(bias_pct) <= 10 AS within_tolerance
FROM (
    SELECT month, count(*) AS n_employees, sum(actual_cost)::BIGINT AS actual_cost, sum(pred_cost) AS pred_cost,
        avg(abs(error_cost)) AS mae_cost,
        coalesce(100 * sum(error_cost) / nullif(sum(actual_cost), 0), 0) AS bias_pct
    FROM blend_all_mean
    GROUP BY month
)
