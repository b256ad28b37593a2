-- dashboard_refresh: DuckDB statement of the rows the Spark job returns.
SELECT 'extract' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (WITH extract AS (
    SELECT s.shipment_id, s.shipment_date, s.warehouse_id, s.customer_id,
           s.planned_transit_days, s.actual_transit_days, s.delivery_status,
           s.shipment_value_inr, s.freight_revenue_inr, s.operational_cost_inr,
           s.profit_inr, s.profit_margin_pct, s.on_time_flag, s.delivery_date,
           w.warehouse_name, w.region AS warehouse_region, w.state,
           c.customer_name, c.customer_segment, c.region AS customer_region
    FROM shipments s
    JOIN warehouses w ON s.warehouse_id = w.warehouse_id
    JOIN customers c ON s.customer_id = c.customer_id
)
SELECT * FROM extract)
UNION ALL
SELECT 'kpi_tiles' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (WITH extract AS (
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
FROM t)
UNION ALL
SELECT 'monthly_trend' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (WITH extract AS (
    SELECT s.shipment_id, s.shipment_date, s.warehouse_id, s.customer_id,
           s.planned_transit_days, s.actual_transit_days, s.delivery_status,
           s.shipment_value_inr, s.freight_revenue_inr, s.operational_cost_inr,
           s.profit_inr, s.profit_margin_pct, s.on_time_flag, s.delivery_date,
           w.warehouse_name, w.region AS warehouse_region, w.state,
           c.customer_name, c.customer_segment, c.region AS customer_region
    FROM shipments s
    JOIN warehouses w ON s.warehouse_id = w.warehouse_id
    JOIN customers c ON s.customer_id = c.customer_id
)
SELECT strftime(shipment_date, '%Y-%m') AS month,
       CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit_inr) AS DECIMAL(22,2)) AS profit
FROM extract WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled') AND shipment_date IS NOT NULL
GROUP BY month ORDER BY month)
UNION ALL
SELECT 'month_of_year_trend' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (WITH extract AS (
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
g AS (
    SELECT CAST(month(shipment_date) AS INTEGER) AS month,
           CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS revenue, CAST(sum(profit_inr) AS DECIMAL(22,2)) AS profit
    FROM extract WHERE shipment_date IS NOT NULL GROUP BY 1
)
SELECT month, 'profit' AS measure, profit AS value FROM g
UNION ALL
SELECT month, 'revenue' AS measure, revenue AS value FROM g
ORDER BY month, measure)
UNION ALL
SELECT 'on_time_rate_by_warehouse' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (WITH extract AS (
    SELECT s.shipment_id, s.shipment_date, s.warehouse_id, s.customer_id,
           s.planned_transit_days, s.actual_transit_days, s.delivery_status,
           s.shipment_value_inr, s.freight_revenue_inr, s.operational_cost_inr,
           s.profit_inr, s.profit_margin_pct, s.on_time_flag, s.delivery_date,
           w.warehouse_name, w.region AS warehouse_region, w.state,
           c.customer_name, c.customer_segment, c.region AS customer_region
    FROM shipments s
    JOIN warehouses w ON s.warehouse_id = w.warehouse_id
    JOIN customers c ON s.customer_id = c.customer_id
)
SELECT warehouse_name, CASE WHEN (CAST(count(on_time_flag) AS HUGEINT)) IS NULL OR (CAST(count(on_time_flag) AS HUGEINT)) = 0 OR (CAST(sum(on_time_flag) AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(sum(on_time_flag) AS HUGEINT) * 100) * 10)) * sign((CAST(count(on_time_flag) AS HUGEINT))) * ((2 * abs(((CAST(sum(on_time_flag) AS HUGEINT) * 100) * 10)) + abs((CAST(count(on_time_flag) AS HUGEINT)))) // (2 * abs((CAST(count(on_time_flag) AS HUGEINT))))) AS DOUBLE) / 10 END AS on_time_pct
FROM extract WHERE on_time_flag IS NOT NULL
GROUP BY warehouse_name ORDER BY on_time_pct, warehouse_name)
UNION ALL
SELECT 'status_distribution' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (WITH extract AS (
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
labels(pos, delivery_status) AS (VALUES (0, 'Delivered'), (1, 'Delayed'), (2, 'In Transit'), (3, 'Returned'), (4, 'Cancelled')),
counts AS (SELECT delivery_status, count(*) AS n FROM extract GROUP BY delivery_status)
SELECT l.delivery_status, CAST(coalesce(c.n, 0) AS BIGINT) AS shipments
FROM labels l LEFT JOIN counts c ON c.delivery_status = l.delivery_status
ORDER BY l.pos)
UNION ALL
SELECT 'segment_margin' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (WITH extract AS (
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
g AS (
    SELECT customer_segment, CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS revenue,
           CAST(sum(profit_inr) AS DECIMAL(22,2)) AS profit
    FROM extract WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled') AND customer_segment IS NOT NULL GROUP BY customer_segment
)
SELECT customer_segment, revenue, profit, CASE WHEN (CAST((revenue) * 100 AS HUGEINT)) IS NULL OR (CAST((revenue) * 100 AS HUGEINT)) = 0 OR (CAST((profit) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((profit) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((revenue) * 100 AS HUGEINT))) * ((2 * abs(((CAST((profit) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((revenue) * 100 AS HUGEINT)))) // (2 * abs((CAST((revenue) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS margin_pct
FROM g ORDER BY margin_pct DESC, customer_segment)
UNION ALL
SELECT 'volume_by_region' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (WITH extract AS (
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
g AS (SELECT warehouse_region, count(*) AS shipments FROM extract WHERE warehouse_region IS NOT NULL GROUP BY warehouse_region)
SELECT warehouse_region, CAST(shipments AS BIGINT) AS shipments,
       CASE WHEN ((SELECT CAST(sum(shipments) AS HUGEINT) FROM g)) IS NULL OR ((SELECT CAST(sum(shipments) AS HUGEINT) FROM g)) = 0 OR (CAST(shipments AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(shipments AS HUGEINT) * 100) * 1)) * sign(((SELECT CAST(sum(shipments) AS HUGEINT) FROM g))) * ((2 * abs(((CAST(shipments AS HUGEINT) * 100) * 1)) + abs(((SELECT CAST(sum(shipments) AS HUGEINT) FROM g)))) // (2 * abs(((SELECT CAST(sum(shipments) AS HUGEINT) FROM g))))) AS INTEGER) END AS share_pct
FROM g ORDER BY shipments DESC, warehouse_region)
