WITH cells AS (
    SELECT column_name, loan_status, try_strptime(value, '%b-%Y')::DATE - DATE '1970-01-01' AS x
    FROM loans UNPIVOT (value FOR column_name IN (issue_d, earliest_cr_line))
    WHERE loan_status IN ('Fully Paid', 'Charged Off')
      AND regexp_full_match(value, '[A-Za-z]{3}-[0-9]{4}') AND x IS NOT NULL
), extremes AS (
    SELECT column_name, loan_status, min(x) AS lo, max(x) AS hi FROM cells GROUP BY ALL
), placed AS (
    SELECT column_name, loan_status, x,
        CASE WHEN lo = hi THEN 1 ELSE least(1 + (35 * (x - lo)) // (hi - lo), 35) END AS bin_no
    FROM cells JOIN extremes USING (column_name, loan_status)
), bins AS (
    SELECT *, unnest(generate_series(1, CASE WHEN lo = hi THEN 1 ELSE 35 END)) AS bin_no FROM extremes
)
SELECT column_name, loan_status, bin_no::INTEGER AS bin_no,
    DATE '1970-01-01' + (lo + ((bin_no - 1) * (hi - lo)) // 35)::INTEGER AS bin_start,
    count(x) AS n_loans
FROM bins LEFT JOIN placed USING (column_name, loan_status, bin_no) GROUP BY ALL
