-- uses: lag_features, expanding_folds
WITH sequences AS (
    SELECT fold_month, employee_id, month, role,
        [
            [n44_lag_3, n70_lag_3, total_meals_lag_3, days_with_meal_lag_3, total_amount_lag_3::DOUBLE],
            [n44_lag_2, n70_lag_2, total_meals_lag_2, days_with_meal_lag_2, total_amount_lag_2::DOUBLE],
            [n44_lag_1, n70_lag_1, total_meals_lag_1, days_with_meal_lag_1, total_amount_lag_1::DOUBLE]
        ] AS raw_sequence
    FROM lag_features JOIN expanding_folds USING (employee_id, month)
    WHERE in_model_cohort
), channels AS (
    SELECT fold_month, place % 5 AS channel, avg(x) AS mean, stddev_pop(x) + 1e-6 AS scale
    FROM (SELECT fold_month, role, unnest(flatten(raw_sequence)) AS x, unnest(range(15)) AS place FROM sequences)
    WHERE role = 'train'
    GROUP BY 1, 2
), scalings AS (
    SELECT fold_month, list(mean ORDER BY channel) AS means, list(scale ORDER BY channel) AS scales
    FROM channels
    GROUP BY fold_month
)
SELECT sequences.*,
    list_transform(raw_sequence, lambda step: list_transform(step, lambda x, i: (x - means[i]) / scales[i]))
        AS scaled_sequence
FROM sequences JOIN scalings USING (fold_month)
