-- uses: clean_checkins
SELECT row_seq, employee_id, checkin_time, meal_type, amount
FROM clean_checkins
WHERE price_mismatch
ORDER BY row_seq
LIMIT 5
