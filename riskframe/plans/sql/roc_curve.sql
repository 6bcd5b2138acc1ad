WITH steps AS (
    SELECT model_name, score, sum(label) AS ones, sum(1 - label) AS zeros
    FROM score_log WHERE label IN (0, 1) AND NOT isnan(score) AND split_name = 'test' GROUP BY ALL
), points AS (
    SELECT * FROM steps UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM steps
)
SELECT model_name, row_number() OVER so_far - 1 AS point_no, score AS threshold,
    (sum(ones) OVER so_far)::BIGINT AS tp, (sum(zeros) OVER so_far)::BIGINT AS fp,
    sum(ones) OVER so_far / nullif(sum(ones) OVER whole, 0) AS tpr,
    sum(zeros) OVER so_far / nullif(sum(zeros) OVER whole, 0) AS fpr
FROM points
WINDOW whole AS (PARTITION BY model_name),
    so_far AS (PARTITION BY model_name ORDER BY score DESC NULLS FIRST)
