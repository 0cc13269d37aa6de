-- uses: judged_swipes
SELECT row_seq, export_date, employee_id, department, meal_type_raw, bonus_meal_raw, shift_raw, amount,
    cumulative_raw, checkin_time, status, reason, drop_reason
FROM judged_swipes
WHERE drop_reason IS NOT NULL
