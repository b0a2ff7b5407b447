-- The first 25 clean lines in row_id order, numbered.
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, *
FROM (SELECT * FROM clean_lines ORDER BY row_id LIMIT 25)
