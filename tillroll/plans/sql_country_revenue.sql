-- The fifteen countries with the highest revenue and their customers (DuckDB form).
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, Country) AS INTEGER) AS rank, Country, revenue, customers
FROM (SELECT Country, SUM(TotalPrice) AS revenue, COUNT(DISTINCT CustomerID) AS customers FROM clean_lines GROUP BY Country)
ORDER BY revenue DESC, Country LIMIT 15
