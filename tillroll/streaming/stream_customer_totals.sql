-- Per-customer totals of the accepted stream lines.
SELECT CustomerID, SUM(LineTotal) AS revenue, COUNT(DISTINCT InvoiceNo) AS invoices, COUNT(*) AS lines,
       MIN(InvoiceDate) AS first_purchase, MAX(InvoiceDate) AS last_purchase
FROM stream_lines GROUP BY CustomerID
