-- Per country, the ten customers with the highest revenue on that country's lines.
WITH g AS (
  SELECT Country, CustomerID, SUM(TotalPrice) AS revenue, COUNT(DISTINCT InvoiceNo) AS invoices
  FROM clean_lines GROUP BY Country, CustomerID
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY revenue DESC, invoices DESC, CustomerID) AS INTEGER) AS rank
  FROM g
)
SELECT Country, rank, CustomerID, revenue, invoices FROM r WHERE rank <= 10
