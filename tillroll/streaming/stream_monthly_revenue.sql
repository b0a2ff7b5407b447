-- Monthly revenue and line count of the accepted stream lines.
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month_start, SUM(LineTotal) AS revenue, COUNT(*) AS lines
FROM stream_lines GROUP BY 1
