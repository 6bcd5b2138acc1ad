WITH cells AS (
    SELECT loan_id, column_name, nullif(value, 'NaN') AS value
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal,
        revol_util, total_acc, mort_acc, pub_rec_bankruptcies
    ))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (loan_id) GROUP BY ALL
