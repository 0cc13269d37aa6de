-- The working days of every month that the monthly tables mention, and of the month before each.
WITH months AS (
    SELECT month FROM employee_months
    UNION SELECT (month - INTERVAL 1 MONTH)::DATE FROM employee_months
    UNION SELECT month FROM tree_forecasts
), days AS (
    SELECT month, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS day FROM months
)
SELECT month,
    count(*) FILTER (isodow(day) < 6 AND day NOT IN (SELECT holiday_date FROM company_holidays)) AS working_days
FROM days
GROUP BY month
