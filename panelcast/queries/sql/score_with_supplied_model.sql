-- uses: lag_features
WITH activations AS (
    SELECT employee_id, month, out44, out70,
        greatest(bias + list_dot_product(input_weights, [
            n44_lag_1, n70_lag_1, total_meals_lag_1, days_with_meal_lag_1, total_amount_lag_1::DOUBLE,
            n44_lag_2, n70_lag_2, total_meals_lag_2, days_with_meal_lag_2, total_amount_lag_2::DOUBLE,
            n44_lag_3, n70_lag_3, total_meals_lag_3, days_with_meal_lag_3, total_amount_lag_3::DOUBLE
        ]), 0) AS activation
    FROM lag_features, network_units
    WHERE n44_lag_3 IS NOT NULL
)
SELECT employee_id, month, sum(activation * out44) AS p44, sum(activation * out70) AS p70,
    44000 * greatest(p44, 0) + 70000 * greatest(p70, 0) AS pred_cost
FROM activations
GROUP BY employee_id, month
