-- First and last month of the revenue series.
SELECT strftime(MIN(InvoiceDate), '%Y-%m') AS monthly_revenue_start,
       strftime(MAX(InvoiceDate), '%Y-%m') AS monthly_revenue_end FROM clean_lines
