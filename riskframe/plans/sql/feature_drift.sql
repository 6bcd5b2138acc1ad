WITH latest AS (
    SELECT * FROM incoming_loans QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY revision DESC) = 1
), sides AS (
    SELECT false AS is_current, * FROM loans UNION ALL BY NAME SELECT true AS is_current, * FROM latest
), numbers AS (
    SELECT is_current, column_name, CASE WHEN NOT isnan(value) THEN value END AS value
    FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal, revol_util, total_acc,
        mort_acc, pub_rec_bankruptcies))
), ranked AS (
    SELECT column_name, value, count(*) OVER (PARTITION BY column_name ORDER BY value) AS n_up_to,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM numbers WHERE NOT is_current AND value IS NOT NULL
), edges AS (
    SELECT column_name, k, min(value) AS edge FROM ranked JOIN range(1, 10) t(k) ON 10 * n_up_to >= k * n GROUP BY ALL
), cells AS (
    SELECT is_current, column_name, CASE WHEN value IS NOT NULL THEN
        (SELECT count(*) FROM edges WHERE edges.column_name = numbers.column_name AND edge < value)::VARCHAR END AS bin
    FROM numbers
    UNION ALL
    SELECT is_current, column_name, bin FROM sides UNPIVOT INCLUDE NULLS (bin FOR column_name IN (
        term, grade, sub_grade, emp_length, home_ownership, verification_status, purpose, initial_list_status,
        application_type))
), shares AS (
    SELECT column_name,
           greatest(count(*) FILTER (NOT is_current) / (SELECT count(*) FROM loans), 0.0001) AS p,
           greatest(count(*) FILTER (is_current) / (SELECT count(*) FROM latest), 0.0001) AS q
    FROM cells GROUP BY column_name, bin
)
SELECT column_name, count(*) AS n_bins, sum((q - p) * ln(q / p)) AS stability_index FROM shares GROUP BY column_name
