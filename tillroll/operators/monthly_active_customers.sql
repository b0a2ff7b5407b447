-- Active, first-time and returning customers and revenue per month.
WITH l AS (
  SELECT CustomerID, TotalPrice, CAST(date_trunc('month', InvoiceDate) AS DATE) AS OrderMonth FROM clean_lines
), t AS (SELECT *, MIN(OrderMonth) OVER (PARTITION BY CustomerID) AS CohortMonth FROM l)
SELECT OrderMonth, COUNT(DISTINCT CustomerID) AS active_customers,
       COUNT(DISTINCT CASE WHEN CohortMonth = OrderMonth THEN CustomerID END) AS new_customers,
       COUNT(DISTINCT CustomerID) - COUNT(DISTINCT CASE WHEN CohortMonth = OrderMonth THEN CustomerID END) AS returning_customers,
       SUM(TotalPrice) AS revenue
FROM t GROUP BY OrderMonth
