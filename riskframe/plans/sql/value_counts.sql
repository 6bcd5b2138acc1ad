WITH counts AS (
    SELECT column_name, value AS text_value, NULL::DOUBLE AS number_value, count(*) AS n_loans
    FROM loans UNPIVOT (value FOR column_name IN (loan_status, home_ownership, purpose, earliest_cr_line))
    GROUP BY column_name, value
    UNION ALL
    SELECT column_name, NULL, value, count(*)
    FROM loans UNPIVOT (value FOR column_name IN (dti, mort_acc))
    WHERE NOT isnan(value) GROUP BY column_name, value
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n_loans DESC, text_value, number_value) AS sort_pos,
    text_value, number_value, n_loans
FROM counts
