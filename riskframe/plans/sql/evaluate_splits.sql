WITH ranked AS (
    -- Equal scores share the mean of their ranks.
    SELECT *, rank() OVER (PARTITION BY model_name, split_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, split_name, score) - 1) / 2 AS mid_rank
    FROM score_log WHERE label IN (0, 1) AND NOT isnan(score)
), measured AS (
    SELECT model_name, split_name, count(*) AS n_rows,
        avg(((score > 0.5)::INTEGER = label)::INTEGER) AS accuracy,
        (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
    FROM ranked GROUP BY ALL
)
SELECT model_name,
    coalesce(max(n_rows) FILTER (split_name = 'train'), 0) AS train_rows,
    coalesce(max(n_rows) FILTER (split_name = 'test'), 0) AS test_rows,
    max(roc_auc) FILTER (split_name = 'train') AS train_roc_auc,
    max(roc_auc) FILTER (split_name = 'test') AS test_roc_auc,
    max(accuracy) FILTER (split_name = 'train') AS train_accuracy,
    max(accuracy) FILTER (split_name = 'test') AS test_accuracy
FROM measured GROUP BY ALL
