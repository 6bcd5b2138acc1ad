SELECT loan_status, label, count(loan_id) AS n_loans,
    count(loan_id) / nullif(sum(count(loan_id)) OVER (), 0) AS class_share
FROM (VALUES ('Fully Paid', 1), ('Charged Off', 0)) AS classes (loan_status, label)
LEFT JOIN loans USING (loan_status)
GROUP BY loan_status, label
