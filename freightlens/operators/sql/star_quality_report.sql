-- star_quality_report: DuckDB statement of the rows the Spark job returns.
WITH r AS (
SELECT 'check_primary_keys' AS "check", * FROM (SELECT 'warehouses' AS table_name, 'warehouse_id' AS rule, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT warehouse_id AS k, count(*) AS n FROM warehouses GROUP BY 1)
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS rule, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT customer_id AS k, count(*) AS n FROM customers GROUP BY 1)
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id' AS rule, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT shipment_id AS k, count(*) AS n FROM shipments GROUP BY 1))
UNION ALL
SELECT 'check_not_null' AS "check", * FROM (SELECT 'warehouses' AS table_name, 'warehouse_id' AS rule, CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS violations FROM warehouses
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
SELECT 'shipments' AS table_name, 'profit_margin_pct' AS rule, CAST(count(*) FILTER (WHERE profit_margin_pct IS NULL) AS BIGINT) AS violations FROM shipments)
UNION ALL
SELECT 'check_types' AS "check", * FROM (SELECT 'shipment_csv_rows' AS table_name, 'shipment_id' AS rule, CAST(count(*) FILTER (WHERE (regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL)) AS BIGINT) AS violations FROM shipment_csv_rows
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
SELECT 'customers' AS table_name, 'region' AS rule, CAST(count(*) FILTER (WHERE length(region) > 50) AS BIGINT) AS violations FROM customers)
UNION ALL
SELECT 'check_foreign_keys' AS "check", * FROM (SELECT 'shipments' AS table_name, 'warehouse_id' AS rule, CAST(count(*) FILTER (WHERE s.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_id = s.warehouse_id)) AS BIGINT) AS violations FROM shipments s
UNION ALL
SELECT 'shipments' AS table_name, 'customer_id' AS rule, CAST(count(*) FILTER (WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)) AS BIGINT) AS violations FROM shipments s
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_date' AS rule, CAST(count(*) FILTER (WHERE shipment_date IS NOT NULL AND NOT (shipment_date BETWEEN DATE '2023-04-01' AND DATE '2026-04-14')) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_date' AS rule, CAST(count(*) FILTER (WHERE delivery_date IS NOT NULL AND NOT (delivery_date BETWEEN DATE '2023-04-01' AND DATE '2026-04-14')) AS BIGINT) AS violations FROM shipments)
UNION ALL
SELECT 'check_domains' AS "check", * FROM (SELECT 'customers' AS table_name, 'customer_segment' AS rule, CAST(count(*) FILTER (WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('Retail', 'E-commerce', 'Wholesale', 'Enterprise')) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_status' AS rule, CAST(count(*) FILTER (WHERE delivery_status IS NOT NULL AND delivery_status NOT IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled', 'Returned')) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'on_time_flag' AS rule, CAST(count(*) FILTER (WHERE on_time_flag IS NOT NULL AND on_time_flag NOT IN (0, 1)) AS BIGINT) AS violations FROM shipments)
UNION ALL
SELECT 'check_ranges' AS "check", * FROM (SELECT 'shipments' AS table_name, 'value_non_negative' AS rule, CAST(count(*) FILTER (WHERE NOT (shipment_value_inr >= 0)) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'revenue_non_negative' AS rule, CAST(count(*) FILTER (WHERE NOT (freight_revenue_inr >= 0)) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'cost_non_negative' AS rule, CAST(count(*) FILTER (WHERE NOT (operational_cost_inr >= 0)) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'actual_days_non_negative' AS rule, CAST(count(*) FILTER (WHERE NOT (actual_transit_days >= 0)) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'planned_days_positive' AS rule, CAST(count(*) FILTER (WHERE NOT (planned_transit_days > 0)) AS BIGINT) AS violations FROM shipments)
UNION ALL
SELECT 'check_delivery_date_rule' AS "check", * FROM (SELECT 'shipments' AS table_name, 'delivery_date_rule' AS rule, CAST(count(*) FILTER (WHERE NOT (CASE WHEN delivery_status IS NULL THEN NULL WHEN delivery_status IN ('Delivered', 'Delayed', 'Returned') THEN delivery_date IS NOT NULL WHEN delivery_status IN ('In Transit', 'Cancelled') THEN delivery_date IS NULL ELSE false END)) AS BIGINT) AS violations FROM shipments)
),
sizes AS (
SELECT 'warehouses' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM warehouses
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM customers
UNION ALL
SELECT 'shipments' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM shipments
UNION ALL
SELECT 'shipment_csv_rows' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM shipment_csv_rows
)
SELECT r."check", r.table_name, r.rule, r.violations, sizes.total_rows FROM r JOIN sizes USING (table_name)
