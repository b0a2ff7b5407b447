-- Each clean line with its month, its customer's first month and the month index.
WITH l AS (
  SELECT row_id, CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS OrderMonth FROM clean_lines
), f AS (SELECT CustomerID, MIN(OrderMonth) AS CohortMonth FROM l GROUP BY CustomerID)
SELECT row_id, l.CustomerID, OrderMonth, CohortMonth,
       CAST((year(OrderMonth) * 12 + month(OrderMonth)) - (year(CohortMonth) * 12 + month(CohortMonth)) + 1 AS INTEGER) AS CohortIndex
FROM l JOIN f USING (CustomerID)
