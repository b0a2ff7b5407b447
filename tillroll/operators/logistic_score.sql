-- Scores from the default coefficients (intercept -0.5, revenue 1.0, items 0.5).
WITH z AS (
WITH k AS (
  SELECT CustomerID, SUM(TotalPrice) AS revenue, CAST(COUNT(DISTINCT InvoiceNo) AS DOUBLE) AS invoices,
         SUM(Quantity) AS items, SUM(TotalPrice) / NULLIF(COUNT(DISTINCT InvoiceNo), 0) AS avg_order_value,
         CAST(date_sub('day', MIN(InvoiceDate), MAX(InvoiceDate)) AS DOUBLE) AS days_between_first_last,
         CAST(CASE WHEN COUNT(DISTINCT InvoiceNo) > 1 THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM clean_lines GROUP BY CustomerID
), f AS (SELECT * FROM k WHERE avg_order_value IS NOT NULL),
m AS (
  SELECT avg(revenue) AS m1, stddev_pop(revenue) AS s1, avg(invoices) AS m2, stddev_pop(invoices) AS s2,
         avg(items) AS m3, stddev_pop(items) AS s3, avg(avg_order_value) AS m4, stddev_pop(avg_order_value) AS s4,
         avg(days_between_first_last) AS m5, stddev_pop(days_between_first_last) AS s5 FROM f
)
SELECT CustomerID, label,
       CASE WHEN s1 > 0 THEN (revenue - m1) / s1 ELSE 0.0 END AS z_revenue,
       CASE WHEN s2 > 0 THEN (invoices - m2) / s2 ELSE 0.0 END AS z_invoices,
       CASE WHEN s3 > 0 THEN (items - m3) / s3 ELSE 0.0 END AS z_items,
       CASE WHEN s4 > 0 THEN (avg_order_value - m4) / s4 ELSE 0.0 END AS z_avg_order_value,
       CASE WHEN s5 > 0 THEN (days_between_first_last - m5) / s5 ELSE 0.0 END AS z_days_between_first_last
FROM f CROSS JOIN m

)
SELECT CustomerID, label, 1.0 / (1.0 + exp(-(-0.5 + 1.0 * z_revenue + 0.5 * z_items))) AS probability,
       CAST(CASE WHEN 1.0 / (1.0 + exp(-(-0.5 + 1.0 * z_revenue + 0.5 * z_items))) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM z
