WITH split AS (
    SELECT file_name, [
        nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
        FOR raw IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM loan_csv
), cells AS (
    SELECT generate_subscripts(fields, 1) AS column_pos, unnest(fields) AS field
    FROM split WHERE len(fields) = 28 AND regexp_full_match(fields[1], '[0-9]{1,18}')
), counts AS (
    SELECT column_pos, count(*) - count(field) AS n_empty, count(field) AS n_filled,
        count(*) FILTER (
            NOT regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        ) AS n_not_number,
        bool_and(regexp_full_match(field, ' *[+-]?[0-9]+ *')) AS is_whole,
        count(try_cast(field AS INTEGER)) AS n_int, count(try_cast(field AS BIGINT)) AS n_bigint
    FROM cells GROUP BY ALL
)
SELECT [
        'loan_id', 'loan_amnt', 'term', 'int_rate', 'installment', 'grade', 'sub_grade',
        'emp_title', 'emp_length', 'home_ownership', 'annual_inc', 'verification_status',
        'issue_d', 'loan_status', 'purpose', 'title', 'dti', 'earliest_cr_line', 'open_acc',
        'pub_rec', 'revol_bal', 'revol_util', 'total_acc', 'initial_list_status',
        'application_type', 'mort_acc', 'pub_rec_bankruptcies', 'address'
    ][column_pos] AS column_name,
    column_pos::INTEGER AS column_pos,
    CASE WHEN n_not_number > 0 OR n_filled = 0 THEN 'string'
        WHEN is_whole AND n_int = n_filled THEN 'int'
        WHEN is_whole AND n_bigint = n_filled THEN 'bigint'
        ELSE 'double' END AS data_type,
    n_empty, n_not_number
FROM counts
