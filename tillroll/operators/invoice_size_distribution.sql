-- How many lines and how much value invoices have.
WITH i AS (
  SELECT CAST(COUNT(*) AS DOUBLE) AS lines, SUM(TotalPrice) AS value FROM clean_lines
  WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
), m AS (SELECT 'lines' AS measure, lines AS v FROM i UNION ALL SELECT 'value', value FROM i)
SELECT measure, COUNT(*) AS invoices, AVG(v) AS mean, MIN(v) AS minimum, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90,
       quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, MAX(v) AS maximum
FROM m GROUP BY measure
