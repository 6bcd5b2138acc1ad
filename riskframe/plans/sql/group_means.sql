SELECT total_acc, count(*) AS n_loans,
    avg(nullif(loan_amnt, 'NaN')) AS mean_loan_amnt,
    avg(nullif(int_rate, 'NaN')) AS mean_int_rate,
    avg(nullif(installment, 'NaN')) AS mean_installment,
    avg(nullif(annual_inc, 'NaN')) AS mean_annual_inc,
    avg(nullif(dti, 'NaN')) AS mean_dti,
    avg(nullif(open_acc, 'NaN')) AS mean_open_acc,
    avg(nullif(pub_rec, 'NaN')) AS mean_pub_rec,
    avg(nullif(revol_bal, 'NaN')) AS mean_revol_bal,
    avg(nullif(revol_util, 'NaN')) AS mean_revol_util,
    avg(nullif(mort_acc, 'NaN')) AS mean_mort_acc,
    avg(nullif(pub_rec_bankruptcies, 'NaN')) AS mean_pub_rec_bankruptcies
FROM loans WHERE NOT isnan(total_acc) GROUP BY ALL
