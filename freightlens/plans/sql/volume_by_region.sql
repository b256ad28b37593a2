-- volume_by_region: DuckDB statement of the rows the Spark job returns.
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
g AS (SELECT warehouse_region, count(*) AS shipments FROM extract WHERE warehouse_region IS NOT NULL GROUP BY warehouse_region)
SELECT warehouse_region, CAST(shipments AS BIGINT) AS shipments,
       CASE WHEN ((SELECT CAST(sum(shipments) AS HUGEINT) FROM g)) IS NULL OR ((SELECT CAST(sum(shipments) AS HUGEINT) FROM g)) = 0 OR (CAST(shipments AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(shipments AS HUGEINT) * 100) * 1)) * sign(((SELECT CAST(sum(shipments) AS HUGEINT) FROM g))) * ((2 * abs(((CAST(shipments AS HUGEINT) * 100) * 1)) + abs(((SELECT CAST(sum(shipments) AS HUGEINT) FROM g)))) // (2 * abs(((SELECT CAST(sum(shipments) AS HUGEINT) FROM g))))) AS INTEGER) END AS share_pct
FROM g ORDER BY shipments DESC, warehouse_region
