SELECT emp_length, sort_pos::INTEGER AS sort_pos,
    count(*) FILTER (loan_status = 'Fully Paid') AS n_fully_paid,
    count(*) FILTER (loan_status = 'Charged Off') AS n_charged_off,
    n_charged_off / nullif(n_fully_paid + n_charged_off, 0) AS charge_off_rate
FROM unnest([
    '< 1 year', '1 year', '2 years', '3 years', '4 years', '5 years', '6 years', '7 years',
    '8 years', '9 years', '10+ years'
]) WITH ORDINALITY AS lengths (emp_length, sort_pos)
LEFT JOIN loans USING (emp_length)
GROUP BY emp_length, sort_pos
