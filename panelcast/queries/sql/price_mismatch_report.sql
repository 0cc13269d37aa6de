-- uses: judged_swipes
SELECT count(*) AS n_meals,
    count(*) FILTER (price_mismatch) AS n_mismatches,
    avg(price_mismatch::INT) AS mismatch_share,
    (SELECT count(*) FROM judged_swipes WHERE failed_rule IS NULL AND price_mismatch) AS n_before_dedup,
    coalesce((list(row_seq ORDER BY row_seq) FILTER (price_mismatch))[:5], []) AS example_rows
FROM judged_swipes
WHERE drop_reason IS NULL
