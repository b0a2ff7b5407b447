-- Customers scored 1 to 5 on recency, frequency and money spent.
WITH k AS (
  SELECT CustomerID, date_sub('day', MAX(InvoiceDate), (SELECT MAX(InvoiceDate) FROM clean_lines)) AS recency_days,
         COUNT(DISTINCT InvoiceNo) AS frequency, round(SUM(TotalPrice), 2) AS monetary
  FROM clean_lines GROUP BY CustomerID
)
SELECT *,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / COUNT(*) OVER ()) AS INTEGER) AS recency_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / COUNT(*) OVER ()) AS INTEGER) AS frequency_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / COUNT(*) OVER ()) AS INTEGER) AS monetary_score
FROM k
