SELECT min(loan_id) AS loan_id, * EXCLUDE (loan_id), count(*) AS n_copies
FROM (SELECT * REPLACE (
    nullif(loan_amnt, 'NaN') AS loan_amnt, nullif(int_rate, 'NaN') AS int_rate,
    nullif(installment, 'NaN') AS installment, nullif(annual_inc, 'NaN') AS annual_inc,
    nullif(dti, 'NaN') AS dti, nullif(open_acc, 'NaN') AS open_acc,
    nullif(pub_rec, 'NaN') AS pub_rec, nullif(revol_bal, 'NaN') AS revol_bal,
    nullif(revol_util, 'NaN') AS revol_util, nullif(total_acc, 'NaN') AS total_acc,
    nullif(mort_acc, 'NaN') AS mort_acc,
    nullif(pub_rec_bankruptcies, 'NaN') AS pub_rec_bankruptcies
) FROM loans)
GROUP BY ALL
