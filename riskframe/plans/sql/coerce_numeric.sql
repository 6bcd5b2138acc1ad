WITH parsed AS (
    SELECT loan_id, [annual_inc, dti, open_acc, total_acc, revol_util, revol_bal] AS texts, [
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN field::DOUBLE END
        FOR field IN texts
    ] AS numbers
    FROM accepted_loans
)
SELECT loan_id,
    numbers[1] AS annual_inc, numbers[2] AS dti, numbers[3] AS open_acc,
    numbers[4] AS total_acc, numbers[5] AS revol_util, numbers[6] AS revol_bal,
    (list_count(texts) - list_count(numbers))::INTEGER AS n_malformed
FROM parsed
