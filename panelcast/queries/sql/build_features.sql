-- uses: lag_features, rolling_features, attendance_features, department_encoding
SELECT *
FROM employee_months
JOIN lag_features USING (employee_id, month)
JOIN rolling_features USING (employee_id, month)
JOIN attendance_features USING (employee_id, month)
JOIN department_encoding USING (employee_id, month, department)
WHERE n44_lag_3 IS NOT NULL
