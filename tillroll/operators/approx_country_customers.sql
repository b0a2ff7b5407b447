-- Revenue and (exact) distinct customers per country; the job's estimate is within 5%.
SELECT Country, SUM(TotalPrice) AS revenue, CAST(COUNT(DISTINCT CustomerID) AS DOUBLE) AS customers
FROM clean_lines GROUP BY Country
