-- uses: judged_swipes
SELECT row_seq, export_date, parsed_id AS employee_id, department, parsed_time AS checkin_time, meal_type, shift,
    parsed_amount AS amount, price_mismatch, bonus_meal_raw, cumulative_raw, reason
FROM judged_swipes
WHERE drop_reason IS NULL
