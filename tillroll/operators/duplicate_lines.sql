-- Lines removed by dedup and the line kept in their place.
WITH checked AS (
  SELECT row_id, InvoiceNo, StockCode, ts, CustomerID, Quantity, UnitPrice, reason FROM valid_lines
), v AS (
  SELECT row_id, min(row_id) OVER (PARTITION BY InvoiceNo, StockCode, ts, CustomerID, Quantity, UnitPrice) AS kept_row_id
  FROM checked WHERE reason IS NULL
)
SELECT row_id, kept_row_id FROM v WHERE row_id <> kept_row_id
