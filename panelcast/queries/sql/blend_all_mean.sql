-- uses: usable_forecasts
SELECT employee_id, month,
    greatest((m1_p44 + m2_p44 + m3_p44 + m4_p44 + m5_p44) / 5, 0) AS p44,
    greatest((m1_p70 + m2_p70 + m3_p70 + m4_p70 + m5_p70) / 5, 0) AS p70,
    44000 * n44 + 70000 * n70 AS actual_cost, 44000 * p44 + 70000 * p70 AS pred_cost,
    pred_cost - actual_cost AS error_cost
FROM usable_forecasts
