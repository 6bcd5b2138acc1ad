WITH charts AS (
    SELECT loan_status, loan_amnt, int_rate, installment, annual_inc, open_acc, total_acc,
        revol_util, revol_bal,
        CASE WHEN annual_inc <= 250000 THEN annual_inc END AS "annual_inc<=250000",
        CASE WHEN dti <= 50 THEN dti END AS "dti<=50",
        CASE WHEN revol_util < 120 THEN revol_util END AS "revol_util<120",
        CASE WHEN revol_bal <= 250000 THEN revol_bal END AS "revol_bal<=250000"
    FROM loans WHERE loan_status IN ('Fully Paid', 'Charged Off')
), cells AS (
    SELECT *, CASE chart WHEN 'loan_amnt' THEN 30 WHEN 'int_rate' THEN 20 ELSE 50 END AS n_bins
    FROM charts UNPIVOT (x FOR chart IN (COLUMNS(* EXCLUDE (loan_status)))) WHERE NOT isnan(x)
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
    count(*) FILTER (loan_status = 'Fully Paid') AS n_fully_paid,
    count(*) FILTER (loan_status = 'Charged Off') AS n_charged_off
FROM bins LEFT JOIN placed USING (chart, bin_no) GROUP BY ALL
