-- The 15 product descriptions with the highest revenue; the null description is a group.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, Description ASC NULLS LAST) AS INT) AS rank,
       Description, revenue
FROM (
  SELECT Description, SUM(TotalPrice) AS revenue
  FROM retail
  GROUP BY Description
  ORDER BY revenue DESC, Description ASC NULLS LAST
  LIMIT 15
)
