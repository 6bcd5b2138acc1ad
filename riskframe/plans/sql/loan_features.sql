WITH cleaned AS (
    SELECT * EXCLUDE (emp_title, emp_length, title) REPLACE (
        nullif(loan_amnt, 'NaN') AS loan_amnt, nullif(int_rate, 'NaN') AS int_rate,
        nullif(installment, 'NaN') AS installment, nullif(annual_inc, 'NaN') AS annual_inc,
        nullif(dti, 'NaN') AS dti, nullif(open_acc, 'NaN') AS open_acc,
        nullif(pub_rec, 'NaN') AS pub_rec, nullif(revol_bal, 'NaN') AS revol_bal,
        nullif(revol_util, 'NaN') AS revol_util, nullif(total_acc, 'NaN') AS total_acc,
        nullif(mort_acc, 'NaN') AS mort_acc,
        nullif(pub_rec_bankruptcies, 'NaN') AS pub_rec_bankruptcies
    )
    FROM loans
), recoded AS (
    SELECT * REPLACE (
        CASE loan_status WHEN 'Fully Paid' THEN 1 WHEN 'Charged Off' THEN 0 END AS loan_status,
        CASE WHEN regexp_full_match(issue_d, '[A-Za-z]{3}-[0-9]{4}')
            THEN try_strptime(issue_d, '%b-%Y')::DATE END AS issue_d,
        CASE WHEN regexp_full_match(earliest_cr_line, '[A-Za-z]{3}-[0-9]{4}')
            THEN try_strptime(earliest_cr_line, '%b-%Y')::DATE END AS earliest_cr_line,
        (CASE WHEN pub_rec = 0 THEN 0 ELSE 1 END)::DOUBLE AS pub_rec,
        CASE WHEN mort_acc > 1 THEN 1 ELSE mort_acc END AS mort_acc,
        CASE WHEN pub_rec_bankruptcies > 1 THEN 1 ELSE pub_rec_bankruptcies END AS pub_rec_bankruptcies
    )
    FROM cleaned
), filled AS (
    SELECT * REPLACE (
        coalesce(mort_acc, round_even(avg(mort_acc) OVER (PARTITION BY total_acc), 0)) + 0 AS mort_acc
    )
    FROM recoded
), complete AS (
    SELECT *, [
        sub_grade, verification_status, purpose, initial_list_status, application_type,
        CASE WHEN home_ownership IN ('ANY', 'NONE') THEN 'OTHER' ELSE home_ownership END,
        right(address, 5)
    ] AS own
    FROM filled WHERE COLUMNS(*) IS NOT NULL
), lowest AS (
    SELECT place, min(value) AS value
    FROM (SELECT generate_subscripts(own, 1) AS place, unnest(own) AS value FROM complete) GROUP BY place
), encoded AS (
    SELECT *, (SELECT list(value ORDER BY place) FROM lowest) AS dropped, [
        'sub_grade', 'verification_status', 'purpose', 'initial_list_status',
        'application_type', 'home_ownership', 'zip_code'
    ] AS names
    FROM complete
)
SELECT loan_id, loan_status AS label, loan_amnt,
    CASE term WHEN ' 36 months' THEN 36 WHEN ' 60 months' THEN 60 END AS term,
    int_rate, installment, annual_inc, dti, year(earliest_cr_line)::INTEGER AS earliest_cr_year,
    open_acc, pub_rec, revol_bal, revol_util, total_acc, mort_acc, pub_rec_bankruptcies,
    [names[i] || '_' || own[i] FOR i IN generate_series(1, 7) IF own[i] <> dropped[i]] AS indicators
FROM encoded
