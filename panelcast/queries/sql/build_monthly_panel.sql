-- uses: employee_days
WITH months AS (
    SELECT employee_id, department, date_trunc('month', date)::DATE AS month,
        sum(n_viet + n_chay)::BIGINT AS n44,
        sum(n_au)::BIGINT AS n70,
        sum(n_meals)::BIGINT AS total_meals,
        sum(total_amount)::DECIMAL(18, 2) AS total_amount,
        sum(has_checkin)::BIGINT AS days_with_meal,
        count(*) AS calendar_days
    FROM employee_days
    WHERE department IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *,
    (44000 * n44 + 70000 * n70)::DECIMAL(18, 2) AS expected_amount,
    (total_amount - 44000 * n44 - 70000 * n70)::DECIMAL(18, 2) AS amount_diff,
    lag(n44, 1) OVER history AS n44_lag_1,
    lag(n44, 2) OVER history AS n44_lag_2,
    lag(n44, 3) OVER history AS n44_lag_3,
    lag(n70, 1) OVER history AS n70_lag_1,
    lag(n70, 2) OVER history AS n70_lag_2,
    lag(n70, 3) OVER history AS n70_lag_3,
    CASE WHEN count(*) OVER recent = 3 THEN avg(n44) OVER recent END AS n44_mean_3m,
    CASE WHEN count(*) OVER recent = 3 THEN avg(n70) OVER recent END AS n70_mean_3m,
    n70 / greatest(total_meals, 1) AS au_share,
    CASE WHEN count(*) OVER recent = 3 THEN avg(n70 / greatest(total_meals, 1)) OVER recent END AS au_share_3m,
    row_number() OVER history - 1 AS tenure_months
FROM months
WINDOW history AS (PARTITION BY employee_id ORDER BY month),
    recent AS (PARTITION BY employee_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
