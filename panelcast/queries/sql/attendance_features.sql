-- uses: lag_features, working_calendar
SELECT employee_id, lags.month, this_month.working_days,
    date_diff('month', min(lags.month) OVER (PARTITION BY employee_id), lags.month) AS tenure_months,
    (total_meals_lag_1 + 1) / (total_meals_lag_2 + 1) AS meal_momentum_1_2,
    CASE
        WHEN coalesce(days_with_meal_lag_1, 0) = 0 THEN 0
        WHEN month_before.working_days = 0 THEN 1.5
        ELSE least(days_with_meal_lag_1 / month_before.working_days, 1.5)
    END AS attendance_rate_lag1,
    least(coalesce(n70_lag_1 / (total_meals_lag_1 + 1e-5), 0), 1) AS au_ratio_lag1
FROM lag_features AS lags
JOIN working_calendar AS this_month ON this_month.month = lags.month
JOIN working_calendar AS month_before ON month_before.month = lags.month - INTERVAL 1 MONTH
