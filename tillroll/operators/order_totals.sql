-- Order value per country and invoice.
SELECT Country, InvoiceNo, SUM(TotalPrice) AS TotalPrice
FROM clean_lines WHERE InvoiceNo IS NOT NULL GROUP BY Country, InvoiceNo
