SELECT model_name, split_name, scored_at::DATE AS scored_on,
    count(*) FILTER (label = 1 AND score > 0.5) AS tp,
    count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
    (tp + tn) / count(*) AS accuracy
FROM score_log WHERE label IN (0, 1) AND NOT isnan(score) GROUP BY model_name, split_name, scored_on
