-- The fifteen descriptions with the highest revenue (DuckDB form).
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, Description ASC NULLS LAST) AS INTEGER) AS rank, Description, revenue
FROM (SELECT Description, SUM(TotalPrice) AS revenue FROM clean_lines GROUP BY Description)
ORDER BY revenue DESC, Description ASC NULLS LAST LIMIT 15
