SELECT emp_title, loan_status, count(*) AS n_loans,
    count(*) / sum(count(*)) OVER (PARTITION BY emp_title) AS class_share
FROM loans WHERE loan_status IN ('Fully Paid', 'Charged Off') AND emp_title IS NOT NULL
GROUP BY emp_title, loan_status
