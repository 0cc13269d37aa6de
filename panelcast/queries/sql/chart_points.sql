-- uses: weekday_rate, meal_type_mix, department_meal_mix, hour_by_shift, company_monthly_spend, log_spend_histogram
SELECT 'weekday' AS chart, 'all' AS series, weekday::TEXT AS label, checkin_rate AS value,
    NULL::DOUBLE AS lower_edge, NULL::DOUBLE AS upper_edge
FROM weekday_rate
UNION ALL
SELECT 'meal_mix', 'all', meal_type, share, NULL, NULL FROM meal_type_mix
UNION ALL
SELECT 'department_mix', unnest(['viet', 'chay', 'au']), department, unnest([viet_share, chay_share, au_share]),
    NULL, NULL
FROM department_meal_mix
UNION ALL
SELECT 'meal_hours', shift, hour::TEXT, n_meals, NULL, NULL FROM hour_by_shift
UNION ALL
SELECT 'spend_histogram', 'all', bin::TEXT, n_rows, lower_edge, upper_edge FROM log_spend_histogram
UNION ALL
SELECT 'monthly_spend', 'all', strftime(month, '%Y-%m'), total_amount::DOUBLE, NULL, NULL FROM company_monthly_spend
