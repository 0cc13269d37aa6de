-- uses: usable_forecasts
-- The usable forecasts with one row per model, priced as they are and after clipping.
SELECT *, 44000 * n44 + 70000 * n70 AS actual, 44000 * p44 + 70000 * p70 AS unclipped_cost,
    44000 * greatest(p44, 0) + 70000 * greatest(p70, 0) AS clipped_cost, clipped_cost - actual AS cost_error
FROM (
    SELECT employee_id, month, n44, n70, unnest(['m1', 'm2', 'm3', 'm4', 'm5']) AS model,
        unnest([m1_p44, m2_p44, m3_p44, m4_p44, m5_p44]) AS p44,
        unnest([m1_p70, m2_p70, m3_p70, m4_p70, m5_p70]) AS p70
    FROM usable_forecasts
)
