-- The ten customers with the highest revenue, dates as text.
WITH k AS (
  SELECT CustomerID, SUM(TotalPrice) AS revenue, COUNT(DISTINCT InvoiceNo) AS invoices,
         SUM(Quantity) AS items, MIN(InvoiceDate) AS fp, MAX(InvoiceDate) AS lp
  FROM clean_lines GROUP BY CustomerID
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, invoices DESC, CustomerID) AS INTEGER) AS rank,
       CustomerID, revenue, invoices, items, strftime(fp, '%Y-%m-%d') AS first_purchase,
       strftime(lp, '%Y-%m-%d') AS last_purchase, revenue / NULLIF(invoices, 0) AS avg_order_value,
       date_sub('day', fp, lp) AS days_between_first_last, invoices > 1 AS repeat_customer
FROM k ORDER BY revenue DESC, invoices DESC, CustomerID LIMIT 10
