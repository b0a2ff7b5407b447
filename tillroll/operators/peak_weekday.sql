-- The weekday with the highest revenue; ties to the earlier day.
WITH d AS (
  SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                        (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_number, Weekday)
), s AS (SELECT InvoiceWeekday, SUM(TotalPrice) AS t FROM clean_lines GROUP BY InvoiceWeekday)
SELECT Weekday, COALESCE(t, 0.0) AS TotalPrice
FROM d LEFT JOIN s ON d.Weekday = s.InvoiceWeekday ORDER BY TotalPrice DESC, day_number LIMIT 1
