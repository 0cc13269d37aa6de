-- uses: clean_checkins
SELECT count(*) AS n_sunday_meals FROM clean_checkins WHERE isodow(checkin_time) = 7
