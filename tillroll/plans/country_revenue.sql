-- The 15 countries with the highest revenue, with their exact number of customers.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, Country ASC) AS INT) AS rank,
       Country, revenue, customers
FROM (
  SELECT Country, SUM(TotalPrice) AS revenue, COUNT(DISTINCT CustomerID) AS customers
  FROM retail
  GROUP BY Country
  ORDER BY revenue DESC, Country ASC
  LIMIT 15
)
