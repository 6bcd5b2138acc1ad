WITH memberships AS (
    SELECT loan_status,
        nullif(annual_inc, 'NaN') >= 250000 AS "annual_inc>=250000",
        nullif(annual_inc, 'NaN') >= 1000000 AS "annual_inc>=1000000",
        nullif(dti, 'NaN') >= 40 AS "dti>=40",
        nullif(dti, 'NaN') >= 50 AS "dti>=50",
        nullif(open_acc, 'NaN') > 40 AS "open_acc>40",
        nullif(total_acc, 'NaN') > 80 AS "total_acc>80",
        nullif(revol_util, 'NaN') > 120 AS "revol_util>120",
        nullif(revol_bal, 'NaN') > 250000 AS "revol_bal>250000"
    FROM loans
)
SELECT segment, count(*) FILTER (is_member) AS n_loans, 100 * n_loans / count(*) AS percent_of_all,
    count(*) FILTER (is_member AND loan_status = 'Fully Paid') AS n_fully_paid,
    count(*) FILTER (is_member AND loan_status = 'Charged Off') AS n_charged_off
FROM memberships UNPIVOT INCLUDE NULLS (is_member FOR segment IN (COLUMNS(* EXCLUDE (loan_status))))
GROUP BY segment
