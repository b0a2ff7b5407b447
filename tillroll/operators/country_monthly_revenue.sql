-- Monthly revenue per country over the common month range, zero-filled.
WITH b AS (
  SELECT CAST(date_trunc('month', MIN(InvoiceDate)) AS DATE) AS lo,
         CAST(date_trunc('month', MAX(InvoiceDate)) AS DATE) AS hi FROM clean_lines
), m AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ms FROM b WHERE lo IS NOT NULL),
c AS (SELECT DISTINCT Country FROM clean_lines),
s AS (SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS ms, SUM(TotalPrice) AS r FROM clean_lines GROUP BY 1, 2)
SELECT c.Country, last_day(m.ms) AS Month, COALESCE(s.r, 0.0) AS Revenue
FROM c CROSS JOIN m LEFT JOIN s ON s.Country = c.Country AND s.ms = m.ms
