-- on_time_by_warehouse: DuckDB statement of the rows the Spark job returns.
WITH detail AS (
    SELECT s.shipment_id, s.shipment_date,
           CAST(year(s.shipment_date) AS INTEGER) AS ship_year,
           CAST(month(s.shipment_date) AS INTEGER) AS ship_month_num,
           strftime(s.shipment_date, '%b-%Y') AS ship_month_name,
           CAST(quarter(s.shipment_date) AS INTEGER) AS ship_quarter,
           s.delivery_date, w.warehouse_name, w.region AS warehouse_region,
           c.customer_name, c.customer_segment, c.region AS customer_region,
           s.planned_transit_days, s.actual_transit_days, s.delivery_status,
           s.shipment_value_inr, s.freight_revenue_inr, s.operational_cost_inr,
           s.profit_inr, s.profit_margin_pct, s.on_time_flag
    FROM shipments s
    JOIN warehouses w ON s.warehouse_id = w.warehouse_id
    JOIN customers c ON s.customer_id = c.customer_id
    WHERE s.shipment_date IS NOT NULL
),
g AS (
    SELECT warehouse_name, count(*) AS terminal_shipments, sum(on_time_flag) AS on_time_shipments
    FROM detail WHERE on_time_flag IS NOT NULL GROUP BY warehouse_name
)
SELECT warehouse_name, CAST(terminal_shipments AS BIGINT) AS terminal_shipments,
       CAST(on_time_shipments AS BIGINT) AS on_time_shipments,
       CASE WHEN (CAST(terminal_shipments AS HUGEINT)) IS NULL OR (CAST(terminal_shipments AS HUGEINT)) = 0 OR (CAST(on_time_shipments AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(on_time_shipments AS HUGEINT) * 100) * 10)) * sign((CAST(terminal_shipments AS HUGEINT))) * ((2 * abs(((CAST(on_time_shipments AS HUGEINT) * 100) * 10)) + abs((CAST(terminal_shipments AS HUGEINT)))) // (2 * abs((CAST(terminal_shipments AS HUGEINT))))) AS DOUBLE) / 10 END AS on_time_pct
FROM g
ORDER BY on_time_pct DESC, warehouse_name
