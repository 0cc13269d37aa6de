-- uses: history_lengths
SELECT threshold,
    count(*) FILTER (n_months < threshold) AS n_below, 100 * n_below / count(*) AS pct_below,
    count(*) - n_below AS n_at_least, 100 * n_at_least / count(*) AS pct_at_least
FROM (SELECT n_months, unnest([1, 2, 3, 4, 6, 12]) AS threshold FROM history_lengths)
GROUP BY threshold
