WITH flagged AS (
    SELECT * REPLACE (
        (CASE loan_status WHEN 'Fully Paid' THEN 1 WHEN 'Charged Off' THEN 0 END)::DOUBLE AS loan_status,
        (CASE WHEN pub_rec = 0 THEN 0 ELSE 1 END)::DOUBLE AS pub_rec,
        CASE WHEN nullif(mort_acc, 'NaN') > 1 THEN 1 ELSE mort_acc END AS mort_acc,
        CASE WHEN nullif(pub_rec_bankruptcies, 'NaN') > 1 THEN 1
            ELSE pub_rec_bankruptcies END AS pub_rec_bankruptcies
    )
    FROM loans
), cells AS (
    SELECT loan_id, column_name, nullif(value, 'NaN') AS value
    FROM flagged UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_status, loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec,
        revol_bal, revol_util, total_acc, mort_acc, pub_rec_bankruptcies
    ))
), pairs AS (
    SELECT a.column_name AS target_name, b.column_name, count(a.value + b.value) AS n_pairs,
        nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells AS a JOIN cells AS b USING (loan_id)
    WHERE a.column_name IN ('loan_status', 'mort_acc') AND a.column_name <> b.column_name
    GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY target_name ORDER BY correlation NULLS LAST, column_name
))::INTEGER AS sort_pos
FROM pairs
