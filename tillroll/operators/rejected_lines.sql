-- Every raw line that cleaning drops, with the first check it failed.
WITH v AS (
  SELECT row_id, reason,
         min(row_id) OVER (PARTITION BY reason IS NULL, InvoiceNo, StockCode, ts, CustomerID, Quantity, UnitPrice) AS kept
  FROM valid_lines
)
SELECT row_id, COALESCE(reason, 'duplicate') AS reason FROM v
WHERE reason IS NOT NULL OR row_id <> kept
