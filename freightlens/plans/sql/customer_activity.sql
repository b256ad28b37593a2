-- customer_activity: DuckDB statement of the rows the Spark job returns.
WITH anchor AS (SELECT max(shipment_date) AS d FROM shipments),
per AS (
    SELECT customer_id, count(*) AS n, min(shipment_date) AS first_d, max(shipment_date) AS last_d
    FROM shipments WHERE customer_id IS NOT NULL AND shipment_date IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, CAST(coalesce(per.n, 0) AS BIGINT) AS shipments,
       per.first_d AS first_ship_date, per.last_d AS last_ship_date,
       CAST(date_diff('day', per.last_d, anchor.d) AS INTEGER) AS days_since_last,
       coalesce(per.last_d >= anchor.d - INTERVAL 30 DAY, false) AS active_30d
FROM customers c CROSS JOIN anchor LEFT JOIN per ON per.customer_id = c.customer_id
