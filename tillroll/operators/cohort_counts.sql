-- Distinct active customers per cohort month and month index.
WITH l AS (
  SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS OrderMonth FROM clean_lines
), t AS (
  SELECT CustomerID, OrderMonth, MIN(OrderMonth) OVER (PARTITION BY CustomerID) AS CohortMonth FROM l
)
SELECT CohortMonth,
       CAST((year(OrderMonth) * 12 + month(OrderMonth)) - (year(CohortMonth) * 12 + month(CohortMonth)) + 1 AS INTEGER) AS CohortIndex,
       COUNT(DISTINCT CustomerID) AS customers
FROM t GROUP BY 1, 2
