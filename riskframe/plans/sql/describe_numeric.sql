WITH cells AS (
    SELECT column_name, nullif(value, 'NaN') AS value
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal,
        revol_util, total_acc, mort_acc, pub_rec_bankruptcies
    ))
)
SELECT column_name,
    count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM cells GROUP BY ALL
