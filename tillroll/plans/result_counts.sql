-- Row counts of the three SQL reports and the number of cohort months.
SELECT 'monthly_revenue' AS name, COUNT(DISTINCT date_trunc('month', InvoiceDate)) AS row_count FROM clean_lines
UNION ALL SELECT 'top_products', LEAST(COUNT(DISTINCT COALESCE(Description, chr(1) || 'null')), 15) FROM clean_lines
UNION ALL SELECT 'country_revenue', LEAST(COUNT(DISTINCT Country), 15) FROM clean_lines
UNION ALL SELECT 'cohort_months', COUNT(DISTINCT m) FROM (
  SELECT MIN(date_trunc('month', InvoiceDate)) AS m FROM clean_lines GROUP BY CustomerID)
