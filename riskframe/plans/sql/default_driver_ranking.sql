WITH scores AS (
    SELECT column_name, nullif(value, 'NaN') AS score,
        CASE WHEN score IS NOT NULL THEN (loan_status = 'Charged Off')::INTEGER END AS label
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_amnt, int_rate, installment, annual_inc, dti, open_acc, pub_rec, revol_bal,
        revol_util, total_acc, mort_acc, pub_rec_bankruptcies
    ))
    WHERE loan_status IN ('Fully Paid', 'Charged Off')
), ranked AS (
    -- Equal scores share the mean of their ranks.
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY score)
        + (count(*) OVER (PARTITION BY column_name, score) - 1) / 2 AS mid_rank
    FROM scores
), measured AS (
    SELECT column_name, count(score) AS n_values,
        (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
    FROM ranked GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY abs(roc_auc - 0.5) DESC NULLS LAST, column_name))::INTEGER AS sort_pos
FROM measured
