WITH ranked AS (
    -- Equal scores share the mean of their ranks.
    SELECT *, rank() OVER (PARTITION BY model_name, split_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, split_name, score) - 1) / 2 AS mid_rank
    FROM score_log WHERE label IN (0, 1) AND NOT isnan(score)
), measured AS (
    SELECT model_name, split_name, count(*) AS n_rows,
        (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
        (avg((score > 0.5)::INTEGER) FILTER (label = 1)
            + avg((score <= 0.5)::INTEGER) FILTER (label = 0)) / 2 AS hard_auc
    FROM ranked GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY split_name ORDER BY roc_auc DESC NULLS LAST, model_name
))::INTEGER AS sort_pos
FROM measured
