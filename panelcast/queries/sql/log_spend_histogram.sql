-- uses: log_monthly_spend as employee_months, monthly_spend_histogram
SELECT * FROM monthly_spend_histogram
