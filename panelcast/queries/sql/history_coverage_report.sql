-- uses: history_lengths
SELECT measure, count(*) AS n_employees, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max,
    count(*) FILTER (x > 0) AS n_above_zero
FROM (
    SELECT unnest(['n_months', 'span_months', 'missing_months']) AS measure,
        unnest([n_months, span_months, missing_months])::DOUBLE AS x
    FROM history_lengths
)
GROUP BY measure
