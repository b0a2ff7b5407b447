-- Lines passing the four line checks; first to arrive per dedup key; uncapped line total.
WITH v AS (
  SELECT * FROM valid_lines WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY InvoiceNo, StockCode, ts, CustomerID, Quantity, UnitPrice
                             ORDER BY loaded_at, row_id) = 1
)
SELECT v.row_id, InvoiceNo, StockCode, Description, Quantity, ts AS InvoiceDate, UnitPrice,
       CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, s.country AS Country, Quantity * UnitPrice AS LineTotal
FROM v LEFT JOIN country_names s ON v.Country IS NOT DISTINCT FROM s.raw_country
