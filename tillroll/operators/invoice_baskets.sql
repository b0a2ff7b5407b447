-- Sorted distinct descriptions per invoice.
SELECT InvoiceNo, list_sort(list(DISTINCT Description)) AS items
FROM clean_lines WHERE InvoiceNo IS NOT NULL AND Description IS NOT NULL GROUP BY InvoiceNo
