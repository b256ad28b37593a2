-- check_foreign_keys: DuckDB statement of the rows the Spark job returns.
SELECT 'shipments' AS table_name, 'warehouse_id' AS rule, CAST(count(*) FILTER (WHERE s.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_id = s.warehouse_id)) AS BIGINT) AS violations FROM shipments s
UNION ALL
SELECT 'shipments' AS table_name, 'customer_id' AS rule, CAST(count(*) FILTER (WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)) AS BIGINT) AS violations FROM shipments s
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_date' AS rule, CAST(count(*) FILTER (WHERE shipment_date IS NOT NULL AND NOT (shipment_date BETWEEN DATE '2023-04-01' AND DATE '2026-04-14')) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_date' AS rule, CAST(count(*) FILTER (WHERE delivery_date IS NOT NULL AND NOT (delivery_date BETWEEN DATE '2023-04-01' AND DATE '2026-04-14')) AS BIGINT) AS violations FROM shipments
