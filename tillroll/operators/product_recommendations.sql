-- Per customer, the ten products not bought yet that are most similar to those bought.
WITH bought AS (
  SELECT DISTINCT CustomerID, StockCode FROM clean_lines WHERE regexp_matches(StockCode, '^[0-9]')
), products AS (
  SELECT StockCode, COUNT(*) AS buyers FROM bought GROUP BY StockCode
), common AS (
  SELECT a.StockCode, b.StockCode AS other, COUNT(*) AS buyers
  FROM bought a JOIN bought b ON a.CustomerID = b.CustomerID AND a.StockCode <> b.StockCode GROUP BY 1, 2
), similar_products AS (
  SELECT c.StockCode, c.other, c.buyers / sqrt(p.buyers * o.buyers) AS similarity
  FROM common c JOIN products p ON p.StockCode = c.StockCode JOIN products o ON o.StockCode = c.other
), scores AS (
  SELECT b.CustomerID, s.other AS StockCode, round(SUM(s.similarity), 6) AS score
  FROM bought b JOIN similar_products s ON s.StockCode = b.StockCode GROUP BY 1, 2
), ranked AS (
  SELECT s.*, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, StockCode) AS INTEGER) AS rank
  FROM scores s ANTI JOIN bought b ON b.CustomerID = s.CustomerID AND b.StockCode = s.StockCode WHERE score > 0
), names AS (
  SELECT StockCode, Description, row_number() OVER (PARTITION BY StockCode ORDER BY COUNT(*) DESC, Description) AS place
  FROM clean_lines WHERE Description IS NOT NULL GROUP BY StockCode, Description
)
SELECT r.CustomerID, r.rank, r.StockCode, n.Description, r.score
FROM ranked r LEFT JOIN names n ON n.StockCode = r.StockCode AND n.place = 1 WHERE r.rank <= 10
