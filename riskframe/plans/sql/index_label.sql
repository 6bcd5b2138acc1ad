SELECT (row_number() OVER (ORDER BY loan_status IS NULL, count(*) DESC, loan_status) - 1)::INTEGER AS label,
    loan_status, count(*) AS n_rows
FROM accepted_loans GROUP BY loan_status
