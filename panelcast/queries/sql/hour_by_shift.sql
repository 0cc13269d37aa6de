-- uses: clean_checkins
WITH counts AS (
    SELECT coalesce(shift, 'unknown') AS shift, hour(checkin_time) AS eaten_at, count(*) AS n,
        unnest(range(24))::INT AS hour
    FROM clean_checkins
    GROUP BY 1, 2
)
SELECT shift, hour, coalesce(sum(n) FILTER (eaten_at = hour), 0)::BIGINT AS n_meals, sum(n)::BIGINT AS shift_meals
FROM counts
GROUP BY shift, hour
