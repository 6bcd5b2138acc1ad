WITH finished AS (
    SELECT loan_status, grade, sub_grade, term, verification_status, purpose, initial_list_status,
           application_type, emp_length, right(address, 5) AS zip_code,
           if(home_ownership IN ('ANY', 'NONE'), 'OTHER', home_ownership) AS home_ownership
    FROM loans
    WHERE loan_status IN ('Fully Paid', 'Charged Off')
), counts AS (
    SELECT column_name, category,
           count(*) FILTER (loan_status = 'Fully Paid') + 0.5::DOUBLE AS repaid,
           count(*) FILTER (loan_status = 'Charged Off') + 0.5::DOUBLE AS charged_off
    FROM finished UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE loan_status)))
    GROUP BY ALL
), shares AS (
    SELECT column_name,
           repaid / sum(repaid) OVER (PARTITION BY column_name) AS p,
           charged_off / sum(charged_off) OVER (PARTITION BY column_name) AS q
    FROM counts
), signals AS (
    SELECT column_name, count(*) AS n_categories, sum((p - q) * ln(p / q)) AS information_value
    FROM shares
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(information_value, 12) DESC, column_name))::INT AS sort_pos, *
FROM signals
