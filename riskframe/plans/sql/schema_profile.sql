WITH columns_in_order AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS column_pos,
        replace(replace(lower(column_type), 'integer', 'int'), 'varchar', 'string') AS data_type
    FROM (DESCRIBE accepted_loans)
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accepted_loans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, column_pos, data_type,
    CASE WHEN column_name = 'loan_id' THEN 'id'
        WHEN column_name = 'loan_status' THEN 'target'
        WHEN data_type IN ('int', 'bigint', 'float', 'double') THEN 'numeric'
        WHEN data_type = 'string' THEN 'categorical'
        ELSE 'ignored' END AS column_role,
    count(cell) FILTER (data_type = 'string' OR cell NOT LIKE '%nan') AS n_present,
    count(*) AS n_rows
FROM cells JOIN columns_in_order USING (column_name) GROUP BY ALL
