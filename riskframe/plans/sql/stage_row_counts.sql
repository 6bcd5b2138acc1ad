WITH stages (stage_no, stage_name, n_columns) AS (
    VALUES (1, 'loaded', 27), (2, 'annual_inc', 27), (3, 'dti', 27), (4, 'open_acc', 27),
        (5, 'total_acc', 27), (6, 'revol_util', 27), (7, 'revol_bal', 27),
        (8, 'columns_dropped', 24), (9, 'complete', 24)
), fates AS (
    SELECT CASE
        WHEN (annual_inc <= 250000) IS NOT TRUE THEN 2
        WHEN (dti <= 50) IS NOT TRUE THEN 3
        WHEN (open_acc <= 40) IS NOT TRUE THEN 4
        WHEN (total_acc <= 80) IS NOT TRUE THEN 5
        WHEN (revol_util <= 120) IS NOT TRUE THEN 6
        WHEN (revol_bal <= 250000) IS NOT TRUE THEN 7
        WHEN nullif(loan_amnt + int_rate + installment + pub_rec + mort_acc + pub_rec_bankruptcies, 'NaN') IS NULL
            OR list_count([
                term, grade, sub_grade, home_ownership, verification_status, issue_d,
                loan_status, purpose, earliest_cr_line, initial_list_status, application_type,
                address
            ]) < 12 THEN 9
        ELSE 10 END AS removed_at
    FROM loans
)
SELECT stage_no, stage_name,
    (SELECT count(*) FROM fates WHERE removed_at > stage_no) AS n_rows,
    (SELECT count(*) FROM fates WHERE removed_at = stage_no) AS n_removed,
    n_columns
FROM stages
