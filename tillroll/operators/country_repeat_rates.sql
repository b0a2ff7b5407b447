-- Per country: customers, repeat customers (more than one invoice there), share and revenue.
WITH c AS (
  SELECT Country, CustomerID, COUNT(DISTINCT InvoiceNo) AS invoices, SUM(TotalPrice) AS revenue
  FROM clean_lines GROUP BY Country, CustomerID
)
SELECT Country, COUNT(*) AS customers, COUNT(*) FILTER (WHERE invoices > 1) AS repeat_customers,
       COUNT(*) FILTER (WHERE invoices > 1) / COUNT(*) AS repeat_rate, SUM(revenue) AS revenue
FROM c GROUP BY Country
