SELECT employee_id, month, department, n44, n70, total_amount,
    (44000 * n44 + 70000 * n70)::DECIMAL(18, 2) AS expected_amount,
    (total_amount - expected_amount)::DECIMAL(18, 2) AS amount_diff
FROM employee_months
WHERE abs(amount_diff) > 0.01
