WITH cells AS (
    SELECT 'dti' AS chart, dti AS x, 50 AS n_bins FROM loans WHERE NOT isnan(dti)
    UNION ALL
    SELECT 'dti<=50', dti, 50 FROM loans WHERE dti <= 50
), extremes AS (
    SELECT chart, min(x) AS lo, max(x) AS hi, CASE WHEN lo = hi THEN 1 ELSE max(n_bins) END AS k
    FROM cells GROUP BY chart
), placed AS (
    SELECT *, CASE WHEN lo = hi THEN 1 ELSE least(1 + floor((k * (x - lo)) / (hi - lo)), k) END AS bin_no
    FROM cells JOIN extremes USING (chart)
), bins AS (
    SELECT *, unnest(generate_series(1, k))::INTEGER AS bin_no FROM extremes
)
SELECT bins.chart, bins.bin_no,
    bins.lo + (bins.bin_no - 1) * (bins.hi - bins.lo) / bins.k AS bin_low,
    bins.lo + bins.bin_no * (bins.hi - bins.lo) / bins.k AS bin_high,
    count(x) AS n_loans
FROM bins LEFT JOIN placed USING (chart, bin_no) GROUP BY ALL
