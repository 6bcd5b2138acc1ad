WITH raw AS (
    SELECT loan_id, nullif(total_acc, 'NaN') AS total_acc, nullif(mort_acc, 'NaN') AS mortgages,
        CASE WHEN mortgages > 1 THEN 1 ELSE mortgages END AS flag
    FROM loans
), means AS (
    SELECT total_acc, round_even(avg(mortgages), 0) AS usual, round_even(avg(flag), 0) AS usual_flag
    FROM raw GROUP BY ALL
)
SELECT loan_id, total_acc, coalesce(mortgages, usual) + 0 AS mort_acc,
    coalesce(flag, usual_flag) + 0 AS mort_acc_flag,
    mortgages IS NULL AND usual IS NOT NULL AS was_filled
FROM raw LEFT JOIN means USING (total_acc)
