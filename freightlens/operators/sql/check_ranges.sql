-- check_ranges: DuckDB statement of the rows the Spark job returns.
SELECT 'shipments' AS table_name, 'value_non_negative' AS rule, CAST(count(*) FILTER (WHERE NOT (shipment_value_inr >= 0)) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'revenue_non_negative' AS rule, CAST(count(*) FILTER (WHERE NOT (freight_revenue_inr >= 0)) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'cost_non_negative' AS rule, CAST(count(*) FILTER (WHERE NOT (operational_cost_inr >= 0)) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'actual_days_non_negative' AS rule, CAST(count(*) FILTER (WHERE NOT (actual_transit_days >= 0)) AS BIGINT) AS violations FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'planned_days_positive' AS rule, CAST(count(*) FILTER (WHERE NOT (planned_transit_days > 0)) AS BIGINT) AS violations FROM shipments
