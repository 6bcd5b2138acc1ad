WITH versions AS (
    SELECT DISTINCT loan_id, revision, sent_at::DATE AS sent_on,
        (annual_inc <= 250000 AND dti <= 50 AND open_acc <= 40
            AND total_acc <= 80 AND revol_util <= 120 AND revol_bal <= 250000) IS NOT TRUE AS is_outlier,
        nullif(loan_amnt + int_rate + installment + annual_inc + dti + open_acc + pub_rec
            + revol_bal + revol_util + total_acc + mort_acc + pub_rec_bankruptcies, 'NaN') IS NULL AS has_gap,
        term NOT IN (SELECT term FROM loans WHERE term IS NOT NULL)
            OR sub_grade NOT IN (SELECT sub_grade FROM loans WHERE sub_grade IS NOT NULL)
            OR home_ownership NOT IN (SELECT home_ownership FROM loans WHERE home_ownership IS NOT NULL)
            OR purpose NOT IN (SELECT purpose FROM loans WHERE purpose IS NOT NULL) AS has_unseen
    FROM incoming_loans
)
SELECT sent_on, count(*) AS n_versions, count(*) FILTER (is_outlier) AS n_outliers,
    count(*) FILTER (has_gap) AS n_missing, count(*) FILTER (has_unseen) AS n_unseen
FROM versions GROUP BY ALL
