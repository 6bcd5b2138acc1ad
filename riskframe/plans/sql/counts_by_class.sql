WITH merged AS (
    SELECT * REPLACE (
        CASE WHEN home_ownership IN ('ANY', 'NONE') THEN 'OTHER' ELSE home_ownership END AS home_ownership
    )
    FROM loans WHERE loan_status IS NOT NULL
)
SELECT column_name, category, loan_status, count(*) AS n_loans
FROM merged UNPIVOT (category FOR column_name IN (
    grade, sub_grade, term, home_ownership, verification_status, purpose, initial_list_status,
    application_type
))
GROUP BY ALL
