WITH ranges AS (
    SELECT column_name, min(value) AS lo, coalesce(nullif(max(value) - lo, 0), 1) AS span
    FROM (SELECT * FROM loans WHERE annual_inc <= 250000 AND dti <= 50 AND open_acc <= 40
        AND total_acc <= 80 AND revol_util <= 120 AND revol_bal <= 250000) UNPIVOT (value FOR column_name IN (
        loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal,
        revol_util, total_acc, mort_acc, pub_rec_bankruptcies
    ))
    WHERE NOT isnan(value) GROUP BY column_name
), scaled AS (
    SELECT row_no, loan_id, revision, column_name, ((nullif(value, 'NaN') - lo) / span)::FLOAT AS x
    FROM (SELECT row_number() OVER () AS row_no, * FROM incoming_loans) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal,
        revol_util, total_acc, mort_acc, pub_rec_bankruptcies
    )) LEFT JOIN ranges USING (column_name)
)
SELECT loan_id, revision,
    max(x) FILTER (column_name = 'loan_amnt') AS loan_amnt_scaled,
    max(x) FILTER (column_name = 'int_rate') AS int_rate_scaled,
    max(x) FILTER (column_name = 'installment') AS installment_scaled,
    max(x) FILTER (column_name = 'annual_inc') AS annual_inc_scaled,
    max(x) FILTER (column_name = 'dti') AS dti_scaled,
    max(x) FILTER (column_name = 'open_acc') AS open_acc_scaled,
    max(x) FILTER (column_name = 'pub_rec') AS pub_rec_scaled,
    max(x) FILTER (column_name = 'revol_bal') AS revol_bal_scaled,
    max(x) FILTER (column_name = 'revol_util') AS revol_util_scaled,
    max(x) FILTER (column_name = 'total_acc') AS total_acc_scaled,
    max(x) FILTER (column_name = 'mort_acc') AS mort_acc_scaled,
    max(x) FILTER (column_name = 'pub_rec_bankruptcies') AS pub_rec_bankruptcies_scaled
FROM scaled GROUP BY row_no, loan_id, revision
