WITH priced AS (
    SELECT model_name, label, score, loan_amnt, unnest(range(5, 100, 5))::INTEGER AS cutoff_percent
    FROM score_log LEFT JOIN (SELECT DISTINCT loan_id, loan_amnt FROM accepted_loans) USING (loan_id)
    WHERE label IN (0, 1) AND NOT isnan(score) AND split_name = 'test'
), decided AS (
    SELECT *, score > cutoff_percent / 100 AS is_refused FROM priced
)
SELECT model_name, cutoff_percent, count(*) FILTER (NOT is_refused) AS n_approved,
    count(*) FILTER (is_refused AND label = 1) AS n_bad_refused,
    count(*) FILTER (is_refused AND label = 0) AS n_good_refused,
    coalesce(sum(loan_amnt) FILTER (is_refused AND label = 1), 0)::BIGINT AS bad_amount_refused,
    coalesce(sum(loan_amnt) FILTER (is_refused AND label = 0), 0)::BIGINT AS good_amount_refused
FROM decided GROUP BY ALL
