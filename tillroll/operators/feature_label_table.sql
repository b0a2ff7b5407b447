-- Customer features as doubles and the repeat label.
WITH k AS (
  SELECT CustomerID, SUM(TotalPrice) AS revenue, COUNT(DISTINCT InvoiceNo) AS invoices, SUM(Quantity) AS items,
         SUM(TotalPrice) / NULLIF(COUNT(DISTINCT InvoiceNo), 0) AS avg_order_value,
         date_sub('day', MIN(InvoiceDate), MAX(InvoiceDate)) AS days_between_first_last
  FROM clean_lines GROUP BY CustomerID
)
SELECT CustomerID, CAST(revenue AS DOUBLE) AS revenue, CAST(invoices AS DOUBLE) AS invoices,
       CAST(items AS DOUBLE) AS items, CAST(avg_order_value AS DOUBLE) AS avg_order_value,
       CAST(days_between_first_last AS DOUBLE) AS days_between_first_last,
       CAST(CASE WHEN invoices > 1 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM k WHERE revenue IS NOT NULL AND avg_order_value IS NOT NULL AND items IS NOT NULL
