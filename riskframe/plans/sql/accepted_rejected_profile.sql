WITH applications AS (
    SELECT DISTINCT 'accepted' AS decision, loan_id, addr_state, loan_amnt::DOUBLE AS loan_amnt, dti
    FROM accepted_loans
    UNION ALL
    SELECT DISTINCT 'rejected', application_id, addr_state, loan_amnt, dti FROM rejected_applications
)
SELECT addr_state, decision, count(*) AS n_applications,
    count(*) / sum(count(*)) OVER (PARTITION BY addr_state) AS share_of_state,
    avg(nullif(loan_amnt, 'NaN')) AS mean_loan_amnt,
    median(
        CASE WHEN regexp_full_match(dti, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN dti::DOUBLE END
    ) AS median_dti
FROM applications WHERE addr_state IS NOT NULL GROUP BY addr_state, decision
