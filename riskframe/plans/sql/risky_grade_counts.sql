SELECT grade, sub_grade, (row_number() OVER (ORDER BY grade, sub_grade))::INTEGER AS sort_pos,
    count(*) AS n_loans,
    count(*) FILTER (loan_status = 'Fully Paid') AS n_fully_paid,
    count(*) FILTER (loan_status = 'Charged Off') AS n_charged_off
FROM loans WHERE grade IN ('F', 'G') AND sub_grade IS NOT NULL GROUP BY grade, sub_grade
