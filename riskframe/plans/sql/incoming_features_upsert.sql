SELECT loan_id, revision,
    (annual_inc <= 250000 AND dti <= 50 AND open_acc <= 40
        AND total_acc <= 80 AND revol_util <= 120 AND revol_bal <= 250000) IS TRUE AS within_bounds,
    coalesce(nullif(loan_amnt, 'NaN'), (SELECT avg(nullif(loan_amnt, 'NaN')) FROM loans))
        AS loan_amnt_imputed,
    coalesce(nullif(int_rate, 'NaN'), (SELECT avg(nullif(int_rate, 'NaN')) FROM loans))
        AS int_rate_imputed,
    coalesce(nullif(installment, 'NaN'), (SELECT avg(nullif(installment, 'NaN')) FROM loans))
        AS installment_imputed,
    coalesce(nullif(annual_inc, 'NaN'), (SELECT avg(nullif(annual_inc, 'NaN')) FROM loans))
        AS annual_inc_imputed,
    coalesce(nullif(dti, 'NaN'), (SELECT avg(nullif(dti, 'NaN')) FROM loans))
        AS dti_imputed,
    coalesce(nullif(open_acc, 'NaN'), (SELECT avg(nullif(open_acc, 'NaN')) FROM loans))
        AS open_acc_imputed,
    coalesce(nullif(pub_rec, 'NaN'), (SELECT avg(nullif(pub_rec, 'NaN')) FROM loans))
        AS pub_rec_imputed,
    coalesce(nullif(revol_bal, 'NaN'), (SELECT avg(nullif(revol_bal, 'NaN')) FROM loans))
        AS revol_bal_imputed,
    coalesce(nullif(revol_util, 'NaN'), (SELECT avg(nullif(revol_util, 'NaN')) FROM loans))
        AS revol_util_imputed,
    coalesce(nullif(total_acc, 'NaN'), (SELECT avg(nullif(total_acc, 'NaN')) FROM loans))
        AS total_acc_imputed,
    coalesce(nullif(mort_acc, 'NaN'), (SELECT avg(nullif(mort_acc, 'NaN')) FROM loans))
        AS mort_acc_imputed,
    coalesce(nullif(pub_rec_bankruptcies, 'NaN'), (SELECT avg(nullif(pub_rec_bankruptcies, 'NaN')) FROM loans))
        AS pub_rec_bankruptcies_imputed
FROM incoming_loans QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY revision DESC) = 1
