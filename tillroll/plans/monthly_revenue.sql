-- Revenue per month start over the clean lines, only months with sales, ascending.
SELECT CAST(row_number() OVER (ORDER BY month_start) AS INT) AS position, month_start, revenue
FROM (
  SELECT CAST(trunc(InvoiceDate, 'MM') AS TIMESTAMP_NTZ) AS month_start,
         SUM(TotalPrice) AS revenue
  FROM retail
  GROUP BY 1
)
