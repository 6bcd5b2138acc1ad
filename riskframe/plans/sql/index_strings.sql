WITH texts AS (
    SELECT loan_id, column_name, value
    FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        term, grade, sub_grade, emp_title, emp_length, home_ownership, verification_status,
        issue_d, purpose, title, earliest_cr_line, initial_list_status, application_type,
        address
    ))
), ranks AS (
    SELECT column_name, value, row_number() OVER (
        PARTITION BY column_name ORDER BY value IS NULL, count(*) DESC, value
    ) - 1 AS index
    FROM texts GROUP BY column_name, value
), indexed AS (
    SELECT loan_id, texts.column_name, index
    FROM texts JOIN ranks
      ON texts.column_name = ranks.column_name AND texts.value IS NOT DISTINCT FROM ranks.value
)
SELECT loan_id,
    max(index) FILTER (column_name = 'term') AS term_indexed,
    max(index) FILTER (column_name = 'grade') AS grade_indexed,
    max(index) FILTER (column_name = 'sub_grade') AS sub_grade_indexed,
    max(index) FILTER (column_name = 'emp_title') AS emp_title_indexed,
    max(index) FILTER (column_name = 'emp_length') AS emp_length_indexed,
    max(index) FILTER (column_name = 'home_ownership') AS home_ownership_indexed,
    max(index) FILTER (column_name = 'verification_status') AS verification_status_indexed,
    max(index) FILTER (column_name = 'issue_d') AS issue_d_indexed,
    max(index) FILTER (column_name = 'purpose') AS purpose_indexed,
    max(index) FILTER (column_name = 'title') AS title_indexed,
    max(index) FILTER (column_name = 'earliest_cr_line') AS earliest_cr_line_indexed,
    max(index) FILTER (column_name = 'initial_list_status') AS initial_list_status_indexed,
    max(index) FILTER (column_name = 'application_type') AS application_type_indexed,
    max(index) FILTER (column_name = 'address') AS address_indexed
FROM indexed GROUP BY loan_id
