WITH flagged AS (
    SELECT loan_status, pub_rec, mort_acc, pub_rec_bankruptcies,
        (CASE WHEN pub_rec = 0 THEN 0 ELSE 1 END)::DOUBLE AS pub_rec_flag,
        CASE WHEN nullif(mort_acc, 'NaN') >= 1 THEN 1 ELSE mort_acc END AS mort_acc_flag,
        CASE WHEN nullif(pub_rec_bankruptcies, 'NaN') >= 1 THEN 1
            ELSE pub_rec_bankruptcies END AS bankruptcy_flag
    FROM loans WHERE loan_status IN ('Fully Paid', 'Charged Off')
)
SELECT feature_name, feature_value,
    count(*) FILTER (loan_status = 'Fully Paid') AS n_fully_paid,
    count(*) FILTER (loan_status = 'Charged Off') AS n_charged_off
FROM flagged UNPIVOT (feature_value FOR feature_name IN (COLUMNS(* EXCLUDE (loan_status))))
WHERE NOT isnan(feature_value) GROUP BY ALL
