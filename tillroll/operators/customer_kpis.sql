-- Per-customer KPIs over the clean lines.
SELECT CustomerID, SUM(TotalPrice) AS revenue, COUNT(DISTINCT InvoiceNo) AS invoices,
       SUM(Quantity) AS items, MIN(InvoiceDate) AS first_purchase, MAX(InvoiceDate) AS last_purchase,
       SUM(TotalPrice) / NULLIF(COUNT(DISTINCT InvoiceNo), 0) AS avg_order_value,
       date_sub('day', MIN(InvoiceDate), MAX(InvoiceDate)) AS days_between_first_last,
       COUNT(DISTINCT InvoiceNo) > 1 AS repeat_customer
FROM clean_lines GROUP BY CustomerID
