-- inactive_customers: DuckDB statement of the rows the Spark job returns.
SELECT c.customer_name, c.customer_segment
FROM customers c
WHERE NOT EXISTS (
    SELECT 1 FROM shipments s
    WHERE s.customer_id = c.customer_id
      AND s.shipment_date >= (SELECT max(shipment_date) FROM shipments) - INTERVAL 30 DAY
)
