-- Revenue of each sale month as known at the end of each month that loaded lines of it.
WITH months AS (
  SELECT CAST(date_trunc('month', s.InvoiceDate) AS DATE) AS sale_month, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
         COUNT(*) AS lines, SUM(LineTotal) AS revenue_added
  FROM stream_lines s JOIN invoice_lines USING (row_id) GROUP BY ALL
)
SELECT *, SUM(revenue_added) OVER (PARTITION BY sale_month ORDER BY load_month) AS revenue_known FROM months
