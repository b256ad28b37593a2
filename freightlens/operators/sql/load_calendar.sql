-- load_calendar: one row per day from the first ship date to two weeks after the last.
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%b-%Y') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, strftime(d, '%A') AS day_of_week
FROM (SELECT unnest(generate_series(min(shipment_date), max(shipment_date) + 14, INTERVAL 1 DAY)) AS d FROM shipments)
