WITH cells AS (
    SELECT loan_id, loan_status, column_name, value
    FROM loans UNPIVOT (value FOR column_name IN (loan_amnt, installment))
    WHERE loan_status IS NOT NULL AND NOT isnan(value)
), boxes AS (
    SELECT column_name, loan_status, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY ALL
), placed AS (
    SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-6 THEN 'low'
        WHEN value > q3 + 1.5 * (q3 - q1) + 1e-6 THEN 'high' END AS side
    FROM cells JOIN boxes USING (column_name, loan_status)
)
SELECT loan_id, column_name, loan_status, value AS outlier_value, side FROM placed WHERE side IS NOT NULL
