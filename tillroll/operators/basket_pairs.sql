-- Every unordered pair of distinct descriptions on an invoice.
WITH d AS (
  SELECT DISTINCT InvoiceNo, Description FROM clean_lines
  WHERE InvoiceNo IS NOT NULL AND Description IS NOT NULL
)
SELECT a.InvoiceNo, a.Description AS item_a, b.Description AS item_b
FROM d a JOIN d b ON a.InvoiceNo = b.InvoiceNo AND a.Description < b.Description
