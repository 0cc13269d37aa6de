SELECT sha256('example-salt:' || employee_id) AS employee_key, department, month, n44, n70, total_meals,
    total_amount, days_with_meal, calendar_days
FROM employee_months
