SELECT loan_id, model_name, split_name, nullif(score, 'NaN') AS score,
    (nullif(score, 'NaN') > 0.5)::INTEGER AS prediction,
    CASE WHEN label IN (0, 1) THEN prediction = label END AS is_correct
FROM score_log
