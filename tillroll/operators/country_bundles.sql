-- Per country, the five most frequent pairs on that country's invoices.
WITH d AS (
  SELECT DISTINCT Country, InvoiceNo, Description FROM clean_lines
  WHERE InvoiceNo IS NOT NULL AND Description IS NOT NULL
), p AS (
  SELECT a.Country, a.Description AS item_a, b.Description AS item_b, COUNT(*) AS Count
  FROM d a JOIN d b ON a.Country = b.Country AND a.InvoiceNo = b.InvoiceNo AND a.Description < b.Description
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY Count DESC, item_a, item_b) AS INTEGER) AS rank FROM p
)
SELECT Country, rank, item_a || ' + ' || item_b AS ProductPair, Count FROM r WHERE rank <= 5
