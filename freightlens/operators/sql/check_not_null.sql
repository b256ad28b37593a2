-- check_not_null: DuckDB statement of the rows the Spark job returns.
SELECT 'warehouses' AS table_name, 'warehouse_id' AS rule, CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'warehouse_name' AS rule, CAST(count(*) FILTER (WHERE warehouse_name IS NULL) AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'region' AS rule, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'state' AS rule, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS rule, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_segment' AS rule, CAST(count(*) FILTER (WHERE customer_segment IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'region' AS rule, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id' AS rule, CAST(count(*) FILTER (WHERE shipment_id IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_date' AS rule, CAST(count(*) FILTER (WHERE shipment_date IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'warehouse_id' AS rule, CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'customer_id' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'planned_transit_days' AS rule, CAST(count(*) FILTER (WHERE planned_transit_days IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'actual_transit_days' AS rule, CAST(count(*) FILTER (WHERE actual_transit_days IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_status' AS rule, CAST(count(*) FILTER (WHERE delivery_status IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_value_inr' AS rule, CAST(count(*) FILTER (WHERE shipment_value_inr IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'freight_revenue_inr' AS rule, CAST(count(*) FILTER (WHERE freight_revenue_inr IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'operational_cost_inr' AS rule, CAST(count(*) FILTER (WHERE operational_cost_inr IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'profit_inr' AS rule, CAST(count(*) FILTER (WHERE profit_inr IS NULL) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'profit_margin_pct' AS rule, CAST(count(*) FILTER (WHERE profit_margin_pct IS NULL) AS BIGINT) AS violations FROM shipments
