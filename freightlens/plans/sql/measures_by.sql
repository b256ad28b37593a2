-- measures_by: DuckDB statement of the rows the Spark job returns.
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
SELECT warehouse_region, delivery_status,
       CAST(sum(shipment_value_inr) AS DECIMAL(22,2)) AS sum_shipment_value,
       CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS sum_freight_revenue,
       CAST(sum(operational_cost_inr) AS DECIMAL(22,2)) AS sum_operational_cost,
       CAST(sum(profit_inr) AS DECIMAL(22,2)) AS sum_profit,
       CAST(CAST(sum(planned_transit_days) * 10 AS HUGEINT) AS DOUBLE) / (10 * count(planned_transit_days)) AS avg_planned_days,
       CAST(CAST(sum(actual_transit_days) * 10 AS HUGEINT) AS DOUBLE) / (10 * count(actual_transit_days)) AS avg_actual_days,
       CAST(CAST(sum(profit_margin_pct) * 100 AS HUGEINT) AS DOUBLE) / (100 * count(profit_margin_pct)) AS avg_profit_margin_pct,
       CAST(sum(on_time_flag) AS DOUBLE) / count(on_time_flag) AS avg_on_time_flag,
       CASE WHEN (count(on_time_flag)) IS NULL OR (count(on_time_flag)) = 0 OR (sum(on_time_flag)) IS NULL THEN NULL ELSE CAST(sign(((sum(on_time_flag)) * 10000)) * sign((count(on_time_flag))) * ((2 * abs(((sum(on_time_flag)) * 10000)) + abs((count(on_time_flag)))) // (2 * abs((count(on_time_flag))))) AS DOUBLE) / 10000 END AS on_time_rate,
       CASE WHEN (CAST((sum(freight_revenue_inr)) * 100 AS HUGEINT)) IS NULL OR (CAST((sum(freight_revenue_inr)) * 100 AS HUGEINT)) = 0 OR (CAST((sum(profit_inr)) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(((CAST((sum(profit_inr)) * 100 AS HUGEINT)) * 10000)) * sign((CAST((sum(freight_revenue_inr)) * 100 AS HUGEINT))) * ((2 * abs(((CAST((sum(profit_inr)) * 100 AS HUGEINT)) * 10000)) + abs((CAST((sum(freight_revenue_inr)) * 100 AS HUGEINT)))) // (2 * abs((CAST((sum(freight_revenue_inr)) * 100 AS HUGEINT))))) AS DOUBLE) / 10000 END AS blended_margin,
       CAST(count(*) FILTER (WHERE delivery_status = 'Delayed') AS BIGINT) AS delayed_count
FROM extract GROUP BY warehouse_region, delivery_status
ORDER BY warehouse_region, delivery_status
