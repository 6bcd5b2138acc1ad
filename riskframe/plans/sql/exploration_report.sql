WITH cells AS (
    SELECT column_name, value AS text, NULL::DOUBLE AS number
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        term, grade, sub_grade, emp_title, emp_length, home_ownership, verification_status,
        issue_d, loan_status, purpose, title, earliest_cr_line, initial_list_status,
        application_type, address
    ))
    UNION ALL
    SELECT column_name, NULL, nullif(value, 'NaN')
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal,
        revol_util, total_acc, mort_acc, pub_rec_bankruptcies
    ))
), counts AS (
    SELECT *, text IS NOT NULL OR number IS NOT NULL AS is_present, count(*) AS n FROM cells GROUP BY ALL
), positions AS (
    SELECT column_name, (row_number() OVER () - 1)::INTEGER AS column_pos FROM (DESCRIBE loans)
)
SELECT column_name, column_pos,
    coalesce(sum(n) FILTER (is_present), 0)::BIGINT AS n_present,
    coalesce(sum(n) FILTER (NOT is_present), 0)::BIGINT AS n_missing,
    count(*) FILTER (is_present) AS n_distinct,
    coalesce(max(n) FILTER (is_present), 0) AS top_count,
    first(text ORDER BY n DESC, text) FILTER (is_present) AS top_text,
    first(number ORDER BY n DESC, number) FILTER (is_present) AS top_number
FROM counts JOIN positions USING (column_name) GROUP BY ALL
