-- check_domains: DuckDB statement of the rows the Spark job returns.
SELECT 'customers' AS table_name, 'customer_segment' AS rule, CAST(count(*) FILTER (WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('Retail', 'E-commerce', 'Wholesale', 'Enterprise')) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_status' AS rule, CAST(count(*) FILTER (WHERE delivery_status IS NOT NULL AND delivery_status NOT IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled', 'Returned')) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'on_time_flag' AS rule, CAST(count(*) FILTER (WHERE on_time_flag IS NOT NULL AND on_time_flag NOT IN (0, 1)) AS BIGINT) AS violations FROM shipments
