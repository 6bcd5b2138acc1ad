WITH texts AS (
    SELECT loan_id, column_name, value
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        term, grade, sub_grade, emp_title, emp_length, home_ownership, verification_status,
        issue_d, loan_status, purpose, title, earliest_cr_line, initial_list_status,
        application_type, address
    ))
), ranks AS (
    SELECT column_name, value, row_number() OVER (
        PARTITION BY column_name ORDER BY value IS NULL, count(*) DESC, value
    ) - 1 AS index
    FROM texts GROUP BY column_name, value
), indexed AS (
    SELECT loan_id, texts.column_name, index
    FROM texts JOIN ranks
      ON texts.column_name = ranks.column_name AND texts.value IS NOT DISTINCT FROM ranks.value
), numbers AS (
    SELECT loan_id, column_name, nullif(value, 'NaN') AS value
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal,
        revol_util, total_acc, mort_acc, pub_rec_bankruptcies
    ))
), means AS (
    SELECT column_name, avg(value) AS mean FROM numbers GROUP BY ALL HAVING count(value) > 0
), entries AS (
    SELECT loan_id, column_name, coalesce(value, mean) AS x FROM numbers JOIN means USING (column_name)
    UNION ALL
    SELECT loan_id, column_name, index FROM indexed WHERE column_name <> 'loan_status'
), ranges AS (
    SELECT column_name, min(x) AS lo, max(x) AS hi, list_position([
        'loan_amnt', 'int_rate', 'installment', 'annual_inc', 'dti', 'open_acc', 'pub_rec',
        'revol_bal', 'revol_util', 'total_acc', 'mort_acc', 'pub_rec_bankruptcies', 'term',
        'grade', 'sub_grade', 'emp_title', 'emp_length', 'home_ownership',
        'verification_status', 'issue_d', 'purpose', 'title', 'earliest_cr_line',
        'initial_list_status', 'application_type', 'address'
    ], column_name) AS place
    FROM entries GROUP BY column_name
)
SELECT loan_id, any_value(index) AS label, list(x ORDER BY place) AS features_raw,
    list(CASE WHEN lo = hi THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY place) AS features
FROM entries JOIN ranges USING (column_name)
JOIN (SELECT loan_id, index FROM indexed WHERE column_name = 'loan_status') USING (loan_id)
GROUP BY loan_id
