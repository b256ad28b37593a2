-- customer_profitability: DuckDB statement of the rows the Spark job returns.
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
    SELECT customer_id, customer_name, customer_segment, count(*) AS shipments,
           CAST(coalesce(sum(freight_revenue_inr) FILTER (WHERE delivery_status IS NOT NULL AND delivery_status <> 'Cancelled'), 0) AS DECIMAL(22,2)) AS total_revenue,
           CAST(coalesce(sum(profit_inr) FILTER (WHERE delivery_status IS NOT NULL AND delivery_status <> 'Cancelled'), 0) AS DECIMAL(22,2)) AS total_profit,
           sum(on_time_flag) AS flag_sum, count(on_time_flag) AS flag_n
    FROM extract GROUP BY customer_id, customer_name, customer_segment
)
SELECT customer_id, customer_name, customer_segment, CAST(shipments AS BIGINT) AS shipments,
       total_revenue, total_profit,
       CASE WHEN (CAST((total_revenue) * 100 AS HUGEINT)) IS NULL OR (CAST((total_revenue) * 100 AS HUGEINT)) = 0 OR (CAST((total_profit) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((total_profit) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((total_revenue) * 100 AS HUGEINT))) * ((2 * abs(((CAST((total_profit) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((total_revenue) * 100 AS HUGEINT)))) // (2 * abs((CAST((total_revenue) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS profit_margin_pct,
       CASE WHEN (CAST(flag_n AS HUGEINT)) IS NULL OR (CAST(flag_n AS HUGEINT)) = 0 OR (CAST(flag_sum AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(flag_sum AS HUGEINT) * 100) * 10)) * sign((CAST(flag_n AS HUGEINT))) * ((2 * abs(((CAST(flag_sum AS HUGEINT) * 100) * 10)) + abs((CAST(flag_n AS HUGEINT)))) // (2 * abs((CAST(flag_n AS HUGEINT))))) AS DOUBLE) / 10 END AS on_time_pct
FROM g
