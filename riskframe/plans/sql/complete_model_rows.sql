SELECT * EXCLUDE (grade, address, issue_d)
FROM (SELECT * EXCLUDE (emp_title, emp_length, title) FROM loans)
WHERE COLUMNS(*) IS NOT NULL AND NOT list_contains([
    loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal, revol_util,
    total_acc, mort_acc, pub_rec_bankruptcies
], 'NaN'::DOUBLE)
