WITH cells AS (
    SELECT column_name, value IS NULL AS is_missing
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        term, grade, sub_grade, emp_title, emp_length, home_ownership, verification_status,
        issue_d, loan_status, purpose, title, earliest_cr_line, initial_list_status,
        application_type, address
    ))
    UNION ALL
    SELECT column_name, nullif(value, 'NaN') IS NULL
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal,
        revol_util, total_acc, mort_acc, pub_rec_bankruptcies
    ))
)
SELECT column_name, count(*) FILTER (is_missing) AS n_missing, 100 * n_missing / count(*) AS percent_missing
FROM cells GROUP BY column_name HAVING n_missing > 0
