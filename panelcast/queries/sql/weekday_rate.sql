-- uses: employee_days
SELECT day::INT AS weekday, count(date) AS n_days, coalesce(sum(has_checkin), 0)::BIGINT AS n_checkin_days,
    coalesce(sum(n_meals), 0)::BIGINT AS n_meals, avg(has_checkin) AS checkin_rate
FROM range(7) AS week (day) LEFT JOIN employee_days ON isodow(date) - 1 = day
GROUP BY day
