-- on_time_rate_by_warehouse: DuckDB statement of the rows the Spark job returns.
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
)
SELECT warehouse_name, CASE WHEN (CAST(count(on_time_flag) AS HUGEINT)) IS NULL OR (CAST(count(on_time_flag) AS HUGEINT)) = 0 OR (CAST(sum(on_time_flag) AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(sum(on_time_flag) AS HUGEINT) * 100) * 10)) * sign((CAST(count(on_time_flag) AS HUGEINT))) * ((2 * abs(((CAST(sum(on_time_flag) AS HUGEINT) * 100) * 10)) + abs((CAST(count(on_time_flag) AS HUGEINT)))) // (2 * abs((CAST(count(on_time_flag) AS HUGEINT))))) AS DOUBLE) / 10 END AS on_time_pct
FROM extract WHERE on_time_flag IS NOT NULL
GROUP BY warehouse_name ORDER BY on_time_pct, warehouse_name
