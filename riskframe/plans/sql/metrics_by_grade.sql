WITH graded AS (
    SELECT model_name, coalesce(grade, 'unknown') AS grade, label, score
    FROM score_log LEFT JOIN (SELECT DISTINCT loan_id, grade FROM accepted_loans) USING (loan_id)
    WHERE label IN (0, 1) AND NOT isnan(score) AND split_name = 'test'
), ranked AS (
    -- Equal scores share the mean of their ranks.
    SELECT *, rank() OVER (PARTITION BY model_name, grade ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, grade, score) - 1) / 2 AS mid_rank
    FROM graded
)
SELECT model_name, grade, count(*) AS n_rows, sum(label)::BIGINT AS n_positive, avg(score) AS mean_score,
    avg(((score > 0.5)::INTEGER = label)::INTEGER) AS accuracy,
    (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM ranked GROUP BY ALL
