SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text_value))::INTEGER AS sort_pos,
    text_value, count(*) AS n_loans
FROM (SELECT emp_title, lower(title) AS title, purpose FROM loans)
    UNPIVOT (text_value FOR column_name IN (emp_title, title, purpose))
GROUP BY column_name, text_value
QUALIFY sort_pos <= CASE column_name WHEN 'emp_title' THEN 30 WHEN 'title' THEN 10 ELSE 5 END
