-- uses: model_forecasts
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_rows,
    nullif(corr(a.cost_error, b.cost_error), 'NaN'::DOUBLE) AS correlation
FROM model_forecasts AS a JOIN model_forecasts AS b USING (employee_id, month)
WHERE a.model < b.model
GROUP BY 1, 2
