-- The fifteen most frequent pairs, labelled 'A + B'.
WITH d AS (
  SELECT DISTINCT InvoiceNo, Description FROM clean_lines
  WHERE InvoiceNo IS NOT NULL AND Description IS NOT NULL
), p AS (
  SELECT a.Description AS item_a, b.Description AS item_b, COUNT(*) AS Count
  FROM d a JOIN d b ON a.InvoiceNo = b.InvoiceNo AND a.Description < b.Description GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY Count DESC, item_a, item_b) AS INTEGER) AS rank,
       item_a || ' + ' || item_b AS ProductPair, Count
FROM p ORDER BY Count DESC, item_a, item_b LIMIT 15
