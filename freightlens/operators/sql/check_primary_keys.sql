-- check_primary_keys: DuckDB statement of the rows the Spark job returns.
SELECT 'warehouses' AS table_name, 'warehouse_id' AS rule, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT warehouse_id AS k, count(*) AS n FROM warehouses GROUP BY 1)
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS rule, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT customer_id AS k, count(*) AS n FROM customers GROUP BY 1)
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id' AS rule, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT shipment_id AS k, count(*) AS n FROM shipments GROUP BY 1)
