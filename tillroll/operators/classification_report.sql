-- Classification report of the default-coefficient scores.
WITH s AS (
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

), c AS (
  SELECT COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM s
), r AS (
  SELECT coalesce(tn / NULLIF(tn + fn, 0), 0.0) AS p0, coalesce(tn / NULLIF(tn + fp, 0), 0.0) AS r0,
         coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS p1, coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS r1,
         CAST(tn + fp AS DOUBLE) AS s0, CAST(tp + fn AS DOUBLE) AS s1,
         coalesce((tn + tp) / NULLIF(tn + fp + tp + fn, 0), 0.0) AS acc FROM c
), f AS (
  SELECT *, coalesce(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0.0) AS f1 FROM r
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, s0 + s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / NULLIF(s0 + s1, 0), 0.0),
                 coalesce((r0 * s0 + r1 * s1) / NULLIF(s0 + s1, 0), 0.0),
                 coalesce((f0 * s0 + f1 * s1) / NULLIF(s0 + s1, 0), 0.0), s0 + s1 FROM f
