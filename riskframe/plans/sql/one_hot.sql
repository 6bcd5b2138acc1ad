WITH categories AS (
    SELECT is_incoming, loan_id, revision, [
        sub_grade, verification_status, purpose, initial_list_status, application_type,
        CASE WHEN home_ownership IN ('ANY', 'NONE') THEN 'OTHER' ELSE home_ownership END,
        right(address, 5)
    ] AS own
    FROM (
        SELECT *, false AS is_incoming FROM loans
        UNION ALL BY NAME SELECT *, true AS is_incoming FROM incoming_loans
    )
), seen AS (
    SELECT DISTINCT generate_subscripts(own, 1) AS place, unnest(own) AS value
    FROM categories WHERE NOT is_incoming
), kept AS (
    SELECT place, value, [
        'sub_grade', 'verification_status', 'purpose', 'initial_list_status',
        'application_type', 'home_ownership', 'zip_code'
    ][place] || '_' || value AS name
    FROM seen QUALIFY value > min(value) OVER (PARTITION BY place)
), encoded AS (
    SELECT *, (SELECT list(kept ORDER BY place, value) FROM kept) AS levels FROM categories WHERE is_incoming
)
SELECT loan_id, revision,
    [(own[level.place] IS NOT DISTINCT FROM level.value)::INTEGER FOR level IN levels] AS indicators,
    [level.name FOR level IN levels IF own[level.place] = level.value] AS active_names
FROM encoded
