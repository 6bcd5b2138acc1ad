WITH split AS (
    SELECT file_name, [
        nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
        FOR raw IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM loan_csv
), parsed AS (
    SELECT file_name, fields, [
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN field::DOUBLE END
        FOR field IN fields
    ] AS numbers,
    numbers[11] AS annual_inc, numbers[17] AS dti, numbers[19] AS open_acc,
    numbers[23] AS total_acc, numbers[22] AS revol_util, numbers[21] AS revol_bal
    FROM split
), judged AS (
    SELECT file_name, CASE
        WHEN fields[1] = 'loan_id' THEN 'header'
        WHEN (len(fields) = 28 AND regexp_full_match(fields[1], '[0-9]{1,18}')) IS NOT TRUE THEN 'malformed'
        WHEN annual_inc <= 250000 AND dti <= 50 AND open_acc <= 40
            AND total_acc <= 80 AND revol_util <= 120 AND revol_bal <= 250000 THEN 'kept'
        ELSE 'outlier' END AS fate
    FROM parsed
)
SELECT file_name, count(*) AS n_records,
    count(*) FILTER (fate = 'header') AS n_headers, count(*) FILTER (fate = 'malformed') AS n_malformed,
    count(*) FILTER (fate = 'kept') AS n_kept, count(*) FILTER (fate = 'outlier') AS n_outliers
FROM judged GROUP BY ALL
