SELECT employee_id, month,
    lag(n44, 1) OVER history AS n44_lag_1,
    lag(n44, 2) OVER history AS n44_lag_2,
    lag(n44, 3) OVER history AS n44_lag_3,
    lag(n70, 1) OVER history AS n70_lag_1,
    lag(n70, 2) OVER history AS n70_lag_2,
    lag(n70, 3) OVER history AS n70_lag_3,
    lag(total_meals, 1) OVER history AS total_meals_lag_1,
    lag(total_meals, 2) OVER history AS total_meals_lag_2,
    lag(total_meals, 3) OVER history AS total_meals_lag_3,
    lag(days_with_meal, 1) OVER history AS days_with_meal_lag_1,
    lag(days_with_meal, 2) OVER history AS days_with_meal_lag_2,
    lag(days_with_meal, 3) OVER history AS days_with_meal_lag_3,
    lag(total_amount, 1) OVER history AS total_amount_lag_1,
    lag(total_amount, 2) OVER history AS total_amount_lag_2,
    lag(total_amount, 3) OVER history AS total_amount_lag_3
FROM employee_months
WINDOW history AS (PARTITION BY employee_id ORDER BY month)
