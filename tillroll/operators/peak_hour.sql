-- The hour with the highest revenue.
SELECT InvoiceHour, SUM(TotalPrice) AS TotalPrice FROM clean_lines
GROUP BY InvoiceHour ORDER BY TotalPrice DESC, InvoiceHour LIMIT 1
