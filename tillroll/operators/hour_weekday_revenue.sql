-- Weekday-by-hour revenue grid with all 168 cells.
WITH d AS (
  SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                        (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_number, Weekday)
), h AS (SELECT CAST(range AS INTEGER) AS InvoiceHour FROM range(24)),
s AS (SELECT InvoiceWeekday, InvoiceHour, SUM(TotalPrice) AS t, COUNT(*) AS n FROM clean_lines GROUP BY 1, 2)
SELECT CAST(d.day_number AS INTEGER) AS day_number, d.Weekday, h.InvoiceHour,
       COALESCE(s.t, 0.0) AS TotalPrice, COALESCE(s.n, 0) AS lines
FROM d CROSS JOIN h LEFT JOIN s ON s.InvoiceWeekday = d.Weekday AND s.InvoiceHour = h.InvoiceHour
