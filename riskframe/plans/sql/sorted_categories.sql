SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) AS sort_pos,
    category
FROM loans UNPIVOT INCLUDE NULLS (category FOR column_name IN (grade, sub_grade, term, emp_length))
GROUP BY column_name, category
