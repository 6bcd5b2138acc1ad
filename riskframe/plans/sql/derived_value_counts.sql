WITH derived AS (
    SELECT right(address, 5) AS zip_code,
        CASE WHEN regexp_full_match(
            lower(earliest_cr_line), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}'
        ) THEN right(earliest_cr_line, 4) END AS earliest_cr_year
    FROM loans
)
SELECT feature_name, text_value, count(*) AS n_loans, count(*) OVER (PARTITION BY feature_name) AS n_distinct
FROM derived UNPIVOT (text_value FOR feature_name IN (zip_code, earliest_cr_year))
GROUP BY feature_name, text_value
