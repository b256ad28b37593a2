-- segment_margin: DuckDB statement of the rows the Spark job returns.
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
g AS (
    SELECT customer_segment, CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS revenue,
           CAST(sum(profit_inr) AS DECIMAL(22,2)) AS profit
    FROM extract WHERE (delivery_status IS NULL OR delivery_status <> 'Cancelled') AND customer_segment IS NOT NULL GROUP BY customer_segment
)
SELECT customer_segment, revenue, profit, CASE WHEN (CAST((revenue) * 100 AS HUGEINT)) IS NULL OR (CAST((revenue) * 100 AS HUGEINT)) = 0 OR (CAST((profit) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((profit) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((revenue) * 100 AS HUGEINT))) * ((2 * abs(((CAST((profit) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((revenue) * 100 AS HUGEINT)))) // (2 * abs((CAST((revenue) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS margin_pct
FROM g ORDER BY margin_pct DESC, customer_segment
