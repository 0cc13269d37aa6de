-- uses: judged_swipes
WITH counted AS (
    SELECT unnest(['raw', CASE WHEN drop_reason IS NULL THEN 'kept' ELSE 'removed' END, drop_reason]) AS label
    FROM judged_swipes
), outcomes AS (
    SELECT unnest(['raw', 'kept', 'removed', 'invalid_status', 'bad_employee_id', 'bad_timestamp',
        'unknown_meal_type', 'bad_amount', 'duplicate']) AS outcome
)
SELECT outcome, count(label) AS n_rows, count(label) / (SELECT greatest(count(*), 1) FROM meal_checkins) AS share
FROM outcomes LEFT JOIN counted ON label = outcome
GROUP BY outcome
