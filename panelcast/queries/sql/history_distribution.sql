-- uses: history_lengths
SELECT n_months, count(*) AS n_employees, count(*) FILTER (missing_months > 0) AS n_with_gaps
FROM history_lengths
GROUP BY n_months
