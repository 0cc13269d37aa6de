-- uses: build_features, expanding_folds
SELECT fold_month, employee_id, month, role,
    (COLUMNS('lag|_3m$|^working|^tenure|momentum|^dept_enc')::DOUBLE
        - avg(COLUMNS('lag|_3m$|^working|^tenure|momentum|^dept_enc')) FILTER (role = 'train') OVER fold)
    / (stddev_pop(COLUMNS('lag|_3m$|^working|^tenure|momentum|^dept_enc')) FILTER (role = 'train') OVER fold + 1e-6)
FROM build_features JOIN expanding_folds USING (employee_id, month)
WINDOW fold AS (PARTITION BY fold_month)
QUALIFY min(month) OVER fold < fold_month
