SELECT loan_id, lower(title) AS title, right(address, 5) AS zip_code,
    CASE WHEN regexp_full_match(issue_d, '[A-Za-z]{3}-[0-9]{4}')
        THEN try_strptime(issue_d, '%b-%Y')::DATE END AS issue_month,
    CASE WHEN regexp_full_match(earliest_cr_line, '[A-Za-z]{3}-[0-9]{4}')
        THEN try_strptime(earliest_cr_line, '%b-%Y')::DATE END AS earliest_cr_month,
    year(earliest_cr_month)::INTEGER AS earliest_cr_year,
    CASE WHEN home_ownership IN ('ANY', 'NONE') THEN 'OTHER' ELSE home_ownership END AS home_ownership,
    CASE loan_status WHEN 'Fully Paid' THEN 1 WHEN 'Charged Off' THEN 0 END AS label,
    CASE term WHEN ' 36 months' THEN 36 WHEN ' 60 months' THEN 60 END AS term_months,
    CASE WHEN pub_rec = 0 THEN 0 ELSE 1 END AS pub_rec_flag,
    CASE WHEN nullif(mort_acc, 'NaN') >= 1 THEN 1 ELSE nullif(mort_acc, 'NaN') END AS mort_acc_flag,
    CASE WHEN nullif(pub_rec_bankruptcies, 'NaN') >= 1 THEN 1
        ELSE nullif(pub_rec_bankruptcies, 'NaN') END AS bankruptcy_flag
FROM loans
