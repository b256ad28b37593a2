-- check_delivery_date_rule: DuckDB statement of the rows the Spark job returns.
SELECT 'shipments' AS table_name, 'delivery_date_rule' AS rule, CAST(count(*) FILTER (WHERE NOT (CASE WHEN delivery_status IS NULL THEN NULL WHEN delivery_status IN ('Delivered', 'Delayed', 'Returned') THEN delivery_date IS NOT NULL WHEN delivery_status IN ('In Transit', 'Cancelled') THEN delivery_date IS NULL ELSE false END)) AS BIGINT) AS violations FROM shipments
