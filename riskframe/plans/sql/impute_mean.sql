SELECT loan_id,
    coalesce(nullif(loan_amnt, 'NaN'), avg(nullif(loan_amnt, 'NaN')) OVER ()) AS loan_amnt_imputed,
    coalesce(nullif(int_rate, 'NaN'), avg(nullif(int_rate, 'NaN')) OVER ()) AS int_rate_imputed,
    coalesce(nullif(installment, 'NaN'), avg(nullif(installment, 'NaN')) OVER ()) AS installment_imputed,
    coalesce(nullif(annual_inc, 'NaN'), avg(nullif(annual_inc, 'NaN')) OVER ()) AS annual_inc_imputed,
    coalesce(nullif(dti, 'NaN'), avg(nullif(dti, 'NaN')) OVER ()) AS dti_imputed,
    coalesce(nullif(open_acc, 'NaN'), avg(nullif(open_acc, 'NaN')) OVER ()) AS open_acc_imputed,
    coalesce(nullif(pub_rec, 'NaN'), avg(nullif(pub_rec, 'NaN')) OVER ()) AS pub_rec_imputed,
    coalesce(nullif(revol_bal, 'NaN'), avg(nullif(revol_bal, 'NaN')) OVER ()) AS revol_bal_imputed,
    coalesce(nullif(revol_util, 'NaN'), avg(nullif(revol_util, 'NaN')) OVER ()) AS revol_util_imputed,
    coalesce(nullif(total_acc, 'NaN'), avg(nullif(total_acc, 'NaN')) OVER ()) AS total_acc_imputed,
    coalesce(nullif(mort_acc, 'NaN'), avg(nullif(mort_acc, 'NaN')) OVER ()) AS mort_acc_imputed,
    coalesce(nullif(pub_rec_bankruptcies, 'NaN'), avg(nullif(pub_rec_bankruptcies, 'NaN')) OVER ()) AS pub_rec_bankruptcies_imputed
FROM loans
