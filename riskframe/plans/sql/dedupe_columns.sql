WITH columns_in_order AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS column_pos,
        CASE WHEN regexp_matches(column_type, 'INT|FLOAT|DOUBLE|DECIMAL') THEN 'number'
            ELSE column_type END AS family
    FROM (DESCRIBE accepted_loans)
), cells AS (
    FROM (SELECT loan_id AS row_key, COLUMNS(*)::VARCHAR FROM accepted_loans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
), contents AS (
    SELECT column_name, column_pos, family, list(
        CASE WHEN family = 'number' THEN nullif(cell::DOUBLE, 'NaN')::VARCHAR ELSE cell END
        ORDER BY row_key
    ) AS content
    FROM cells JOIN columns_in_order USING (column_name) GROUP BY ALL
)
SELECT column_name, column_pos,
    nullif(first_value(column_name) OVER same, column_name) AS duplicate_of,
    first_value(column_name) OVER same = column_name AS kept
FROM contents WINDOW same AS (PARTITION BY family, content ORDER BY column_pos)
