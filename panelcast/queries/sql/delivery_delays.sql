-- uses: clean_checkins
SELECT days_late, count(*) AS n_meals, max(share) AS delivered_share
FROM (
    SELECT export_date - checkin_time::DATE AS days_late, cume_dist() OVER (ORDER BY days_late) AS share
    FROM clean_checkins
)
GROUP BY days_late
