-- Revenue per hour of day with sales, ranked.
SELECT InvoiceHour, SUM(TotalPrice) AS TotalPrice,
       CAST(row_number() OVER (ORDER BY SUM(TotalPrice) DESC, InvoiceHour) AS INTEGER) AS rank
FROM clean_lines GROUP BY InvoiceHour
