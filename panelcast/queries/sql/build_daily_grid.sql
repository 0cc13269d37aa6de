-- uses: employee_days
SELECT *,
    isodow(date) >= 6 AS is_weekend,
    date IN (SELECT holiday_date FROM company_holidays) AS is_public_holiday,
    isodow(date) < 6 AND date NOT IN (SELECT holiday_date FROM company_holidays) AS is_workday
FROM employee_days
