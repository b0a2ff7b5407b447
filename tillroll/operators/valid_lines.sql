-- Raw lines with their first failed line check (null when all four pass) and parsed time.
SELECT *,
  CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS ts,
  CASE WHEN CustomerID IS NULL THEN 'missing_customer_id'
       WHEN InvoiceDate IS NULL THEN 'missing_invoice_date'
       WHEN NOT regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            OR try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_invoice_date'
       WHEN Quantity IS NULL OR isnan(Quantity) THEN 'missing_quantity'
       WHEN Quantity <= 0 THEN 'negative_or_zero_quantity'
       WHEN UnitPrice IS NULL OR isnan(UnitPrice) THEN 'missing_price'
       WHEN UnitPrice <= 0 THEN 'negative_or_zero_price' END AS reason
FROM invoice_lines
