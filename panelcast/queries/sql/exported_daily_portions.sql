-- uses: exported_log as meal_checkins, clean_checkins
SELECT checkin_time::DATE AS date, meal_type, count(*) AS n_meals, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM clean_checkins
GROUP BY 1, 2
