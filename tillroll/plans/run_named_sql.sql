-- The three named SQL reports in one long table.
WITH m AS (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS ms, SUM(TotalPrice) AS r FROM clean_lines GROUP BY 1
), p AS (
  SELECT Description, SUM(TotalPrice) AS r FROM clean_lines GROUP BY Description
  ORDER BY r DESC, Description ASC NULLS LAST LIMIT 15
), c AS (
  SELECT Country, SUM(TotalPrice) AS r, COUNT(DISTINCT CustomerID) AS n FROM clean_lines GROUP BY Country
  ORDER BY r DESC, Country LIMIT 15
)
SELECT 'monthly_revenue' AS query, CAST(row_number() OVER (ORDER BY ms) AS INTEGER) AS position,
       strftime(ms, '%Y-%m-%d') AS label, r AS revenue, CAST(NULL AS BIGINT) AS customers FROM m
UNION ALL
SELECT 'top_products', CAST(row_number() OVER (ORDER BY r DESC, Description ASC NULLS LAST) AS INTEGER),
       Description, r, CAST(NULL AS BIGINT) FROM p
UNION ALL
SELECT 'country_revenue', CAST(row_number() OVER (ORDER BY r DESC, Country) AS INTEGER), Country, r, n FROM c
