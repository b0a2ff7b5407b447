-- Invoices per unordered pair of descriptions.
WITH d AS (
  SELECT DISTINCT InvoiceNo, Description FROM clean_lines
  WHERE InvoiceNo IS NOT NULL AND Description IS NOT NULL
)
SELECT a.Description AS item_a, b.Description AS item_b, COUNT(*) AS Count
FROM d a JOIN d b ON a.InvoiceNo = b.InvoiceNo AND a.Description < b.Description
GROUP BY 1, 2
