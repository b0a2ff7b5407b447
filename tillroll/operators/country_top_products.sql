-- Per country, the five descriptions with the highest revenue.
WITH g AS (
  SELECT Country, Description, SUM(TotalPrice) AS revenue, SUM(Quantity) AS units
  FROM clean_lines GROUP BY Country, Description
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY revenue DESC, Description ASC NULLS LAST) AS INTEGER) AS rank FROM g
)
SELECT Country, rank, Description, revenue, units FROM r WHERE rank <= 5
