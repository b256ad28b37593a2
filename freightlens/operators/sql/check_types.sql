-- check_types: DuckDB statement of the rows the Spark job returns.
SELECT 'shipment_csv_rows' AS table_name, 'shipment_id' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'shipment_date' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(shipment_date, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(shipment_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(TRY_STRPTIME(regexp_replace(shipment_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'delivery_date' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(delivery_date, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(delivery_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(TRY_STRPTIME(regexp_replace(delivery_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'warehouse_id' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(warehouse_id, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(warehouse_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(warehouse_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'customer_id' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'planned_transit_days' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(planned_transit_days, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(planned_transit_days, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(planned_transit_days, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 1) AS DECIMAL(5,1)) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'actual_transit_days' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(actual_transit_days, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(actual_transit_days, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(actual_transit_days, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 1) AS DECIMAL(5,1)) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'delivery_status' AS rule, CAST(count(*) FILTER (WHERE length(delivery_status) > 20) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'shipment_value_inr' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(shipment_value_inr, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(shipment_value_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(shipment_value_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'freight_revenue_inr' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(freight_revenue_inr, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(freight_revenue_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(freight_revenue_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'operational_cost_inr' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(operational_cost_inr, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(operational_cost_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(operational_cost_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'profit_inr' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(profit_inr, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(profit_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(profit_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'profit_margin_pct' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(profit_margin_pct, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(profit_margin_pct, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(profit_margin_pct, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, 'on_time_flag' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(on_time_flag, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(on_time_flag, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(on_time_flag, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
UNION ALL
SELECT 'warehouses' AS table_name, 'warehouse_name' AS rule, CAST(count(*) FILTER (WHERE length(warehouse_name) > 100) AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'region' AS rule, CAST(count(*) FILTER (WHERE length(region) > 50) AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'state' AS rule, CAST(count(*) FILTER (WHERE length(state) > 50) AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS rule, CAST(count(*) FILTER (WHERE length(customer_name) > 100) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_segment' AS rule, CAST(count(*) FILTER (WHERE length(customer_segment) > 50) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'region' AS rule, CAST(count(*) FILTER (WHERE length(region) > 50) AS BIGINT) AS violations FROM customers
