SELECT grade, count(*) AS n_loans, count(*) FILTER (loan_status = 'Charged Off') AS n_charged_off,
    n_charged_off / n_loans AS charge_off_rate
FROM loans
WHERE loan_status IN ('Fully Paid', 'Charged Off') AND grade IS NOT NULL
  AND annual_inc <= 250000 AND dti <= 50 AND open_acc <= 40
  AND total_acc <= 80 AND revol_util <= 120 AND revol_bal <= 250000
GROUP BY grade
