-- uses: clean_checkins
SELECT date_trunc('hour', checkin_time) AS hour_start, coalesce(shift, 'unknown') AS shift, count(*) AS n_meals,
    count(*) FILTER (meal_type <> 'au') AS n44, count(*) FILTER (meal_type = 'au') AS n70
FROM clean_checkins
GROUP BY 1, 2
