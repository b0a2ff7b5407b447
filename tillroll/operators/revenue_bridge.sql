-- Invoiced value per month, split into reported revenue and what each cleaning step removes.
WITH lines AS (
  SELECT v.row_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, COALESCE(v.reason, CASE WHEN c.row_id IS NULL THEN 'duplicate' ELSE 'clean' END) AS step,
         CASE WHEN isnan(v.Quantity) OR isnan(v.UnitPrice) THEN 0 ELSE COALESCE(v.Quantity * v.UnitPrice, 0) END AS invoiced,
         c.TotalPrice, v.Quantity > c.Quantity OR v.UnitPrice > c.UnitPrice AS capped
  FROM valid_lines v LEFT JOIN clean_lines c USING (row_id)
),
steps AS (
  SELECT month_start, step, COALESCE(TotalPrice, invoiced) AS value FROM lines
  UNION ALL
  SELECT month_start, 'capping', invoiced - TotalPrice FROM lines WHERE capped
)
SELECT month_start, step, COUNT(*) AS lines, ROUND(SUM(value), 4) AS value FROM steps GROUP BY month_start, step
