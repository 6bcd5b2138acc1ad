WITH split AS (
    SELECT file_name, [
        nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
        FOR raw IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM loan_csv
), parsed AS (
    SELECT fields, [
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN field::DOUBLE END
        FOR field IN fields
    ] AS numbers
    FROM split WHERE len(fields) = 28 AND regexp_full_match(fields[1], '[0-9]{1,18}')
)
SELECT
    fields[1]::BIGINT AS loan_id, numbers[2] AS loan_amnt, fields[3] AS term,
    numbers[4] AS int_rate, numbers[5] AS installment, fields[6] AS grade,
    fields[7] AS sub_grade, fields[8] AS emp_title, fields[9] AS emp_length,
    fields[10] AS home_ownership, numbers[11] AS annual_inc, fields[12] AS verification_status,
    fields[13] AS issue_d, fields[14] AS loan_status, fields[15] AS purpose,
    fields[16] AS title, numbers[17] AS dti, fields[18] AS earliest_cr_line,
    numbers[19] AS open_acc, numbers[20] AS pub_rec, numbers[21] AS revol_bal,
    numbers[22] AS revol_util, numbers[23] AS total_acc, fields[24] AS initial_list_status,
    fields[25] AS application_type, numbers[26] AS mort_acc,
    numbers[27] AS pub_rec_bankruptcies, fields[28] AS address
FROM parsed
