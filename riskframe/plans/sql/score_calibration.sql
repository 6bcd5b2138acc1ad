SELECT model_name, least(floor(greatest(least(score, 1), 0) * 10) + 1, 10)::INT AS band_no,
       count(*) AS n_rows, avg(score) AS mean_score, avg(label) AS observed_rate
FROM score_log
WHERE split_name = 'test' AND label IN (0, 1) AND NOT isnan(score)
GROUP BY ALL
