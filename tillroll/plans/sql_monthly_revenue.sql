-- Revenue per month start, months with sales only, ascending (DuckDB form).
SELECT CAST(row_number() OVER (ORDER BY ms) AS INTEGER) AS position, ms AS month_start, r AS revenue
FROM (SELECT CAST(date_trunc('month', InvoiceDate) AS TIMESTAMP) AS ms, SUM(TotalPrice) AS r FROM clean_lines GROUP BY 1)
