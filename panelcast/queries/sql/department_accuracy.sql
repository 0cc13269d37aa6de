-- uses: model_forecasts
SELECT model, month, CASE WHEN grouping(department) = 1 THEN 'company' ELSE 'department' END AS level, department,
    count(*) AS n_rows, sum(actual)::BIGINT AS actual_cost, sum(clipped_cost) AS pred_cost,
    coalesce(100 * sum(cost_error) / nullif(sum(actual), 0), 0) AS bias_pct,
    coalesce(100 * sum(abs(cost_error)) / nullif(sum(actual), 0), 0) AS wape_pct
FROM model_forecasts LEFT JOIN employee_months USING (employee_id, month)
GROUP BY model, month, ROLLUP (department)
