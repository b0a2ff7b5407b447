-- Sales against cancellations and returns per customer and product with a negative quantity.
WITH l AS (
  SELECT DISTINCT InvoiceNo, StockCode, ts, CustomerID, Quantity, UnitPrice FROM valid_lines
  WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID) AND ts IS NOT NULL AND Quantity <> 0 AND NOT isnan(Quantity)
    AND UnitPrice > 0 AND NOT isnan(UnitPrice)
), s AS (
  SELECT CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, StockCode,
         COALESCE(SUM(Quantity) FILTER (WHERE Quantity > 0), 0) AS sold_units,
         COALESCE(-SUM(Quantity) FILTER (WHERE Quantity < 0 AND InvoiceNo LIKE 'C%'), 0) AS cancelled_units,
         COALESCE(-SUM(Quantity) FILTER (WHERE Quantity < 0 AND (InvoiceNo IS NULL OR InvoiceNo NOT LIKE 'C%')), 0) AS returned_units,
         COALESCE(SUM(Quantity * UnitPrice) FILTER (WHERE Quantity > 0), 0) AS sold,
         COALESCE(-SUM(Quantity * UnitPrice) FILTER (WHERE Quantity < 0), 0) AS reversed
  FROM l GROUP BY ALL HAVING MIN(Quantity) < 0
)
SELECT CustomerID, StockCode, sold_units, cancelled_units, returned_units,
       sold_units - cancelled_units - returned_units AS net_units,
       round(sold, 2) AS sold_value, round(reversed, 2) AS reversed_value, round(sold - reversed, 2) AS net_value
FROM s
