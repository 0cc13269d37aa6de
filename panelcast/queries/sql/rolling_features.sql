SELECT employee_id, month,
    avg(n44) OVER recent AS n44_mean_3m,
    avg(n70) OVER recent AS n70_mean_3m,
    avg(total_meals) OVER recent AS total_meals_mean_3m,
    coalesce(stddev_samp(n44) OVER recent, 0) AS n44_std_3m,
    coalesce(stddev_samp(n70) OVER recent, 0) AS n70_std_3m,
    coalesce(stddev_samp(total_meals) OVER recent, 0) AS total_meals_std_3m,
    CASE WHEN count(*) OVER recent = 3 THEN avg(coalesce(n70 / nullif(total_meals, 0), 0)) OVER recent END
        AS au_share_3m
FROM employee_months
WINDOW recent AS (PARTITION BY employee_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
