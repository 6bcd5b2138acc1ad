SELECT * FROM (
    SELECT * REPLACE (
        nullif(loan_amnt, 'NaN') AS loan_amnt,
        CASE WHEN regexp_full_match(dti, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN dti::DOUBLE END AS dti
    )
    FROM rejected_applications
)
WHERE dti <= 50
