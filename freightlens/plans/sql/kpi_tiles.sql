-- kpi_tiles: DuckDB statement of the rows the Spark job returns.
WITH extract AS (
    SELECT s.shipment_id, s.shipment_date, s.warehouse_id, s.customer_id,
           s.planned_transit_days, s.actual_transit_days, s.delivery_status,
           s.shipment_value_inr, s.freight_revenue_inr, s.operational_cost_inr,
           s.profit_inr, s.profit_margin_pct, s.on_time_flag, s.delivery_date,
           w.warehouse_name, w.region AS warehouse_region, w.state,
           c.customer_name, c.customer_segment, c.region AS customer_region
    FROM shipments s
    JOIN warehouses w ON s.warehouse_id = w.warehouse_id
    JOIN customers c ON s.customer_id = c.customer_id
),
t AS (
    SELECT count(*) AS total_shipments,
           CASE WHEN (CAST(count(on_time_flag) AS HUGEINT)) IS NULL OR (CAST(count(on_time_flag) AS HUGEINT)) = 0 OR (CAST(sum(on_time_flag) AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(sum(on_time_flag) AS HUGEINT) * 100) * 10)) * sign((CAST(count(on_time_flag) AS HUGEINT))) * ((2 * abs(((CAST(sum(on_time_flag) AS HUGEINT) * 100) * 10)) + abs((CAST(count(on_time_flag) AS HUGEINT)))) // (2 * abs((CAST(count(on_time_flag) AS HUGEINT))))) AS DOUBLE) / 10 END AS on_time_pct,
           CAST(sum(freight_revenue_inr) FILTER (WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled')) AS DECIMAL(22,2)) AS total_revenue,
           CASE WHEN (100 * CAST(count(profit_margin_pct) FILTER (WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled')) AS HUGEINT)) IS NULL OR (100 * CAST(count(profit_margin_pct) FILTER (WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled')) AS HUGEINT)) = 0 OR (CAST((sum(profit_margin_pct) FILTER (WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled'))) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(((CAST((sum(profit_margin_pct) FILTER (WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled'))) * 100 AS HUGEINT)) * 10)) * sign((100 * CAST(count(profit_margin_pct) FILTER (WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled')) AS HUGEINT))) * ((2 * abs(((CAST((sum(profit_margin_pct) FILTER (WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled'))) * 100 AS HUGEINT)) * 10)) + abs((100 * CAST(count(profit_margin_pct) FILTER (WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled')) AS HUGEINT)))) // (2 * abs((100 * CAST(count(profit_margin_pct) FILTER (WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled')) AS HUGEINT))))) AS DOUBLE) / 10 END AS avg_margin_pct
    FROM extract
)
SELECT CAST(total_shipments AS BIGINT) AS total_shipments, on_time_pct, total_revenue, avg_margin_pct,
       format('{:,}', total_shipments) AS shipments_label,
       printf('%.1f%%', on_time_pct) AS on_time_label,
       CASE WHEN total_revenue IS NULL THEN NULL
            ELSE CAST(round(CAST(total_revenue AS DECIMAL(38,8)) / 1000000, 2) AS VARCHAR) || 'M' END AS revenue_label,
       printf('%.1f%%', avg_margin_pct) AS margin_label
FROM t
