-- One entry per product code with its most frequent description.
WITH names AS (
  SELECT StockCode, Description,
         row_number() OVER (PARTITION BY StockCode ORDER BY COUNT(*) DESC, Description) AS place
  FROM clean_lines WHERE Description IS NOT NULL GROUP BY StockCode, Description
)
SELECT c.StockCode, ANY_VALUE(n.Description) AS Description, COUNT(DISTINCT c.Description) AS descriptions,
       MIN(UnitPrice) AS lowest_price, MAX(UnitPrice) AS highest_price, SUM(Quantity) AS units,
       SUM(TotalPrice) AS revenue, MIN(InvoiceDate) AS first_sale, MAX(InvoiceDate) AS last_sale
FROM clean_lines c LEFT JOIN names n ON n.StockCode = c.StockCode AND n.place = 1
WHERE c.StockCode IS NOT NULL GROUP BY c.StockCode
