-- uses: usable_forecasts
SELECT employee_id, month, department, usable_forecasts.* EXCLUDE (employee_id, month)
FROM usable_forecasts LEFT JOIN employee_months USING (employee_id, month)
