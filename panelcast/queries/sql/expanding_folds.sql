WITH cohorts AS (
    SELECT employee_id, month, month >= DATE '2025-10-01' AS in_baseline_cohort,
        row_number() OVER (PARTITION BY employee_id ORDER BY month) > 3 AS in_model_cohort
    FROM employee_months
)
SELECT fold_month, employee_id, month, CASE WHEN month = fold_month THEN 'test' ELSE 'train' END AS role,
    in_baseline_cohort, in_model_cohort
FROM cohorts
JOIN (VALUES (DATE '2026-07-01'), (DATE '2026-08-01'), (DATE '2026-09-01')) AS folds (fold_month)
    ON month <= fold_month
WHERE in_baseline_cohort OR in_model_cohort
