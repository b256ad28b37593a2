-- delay_share_by_warehouse_month: DuckDB statement of the rows the Spark job returns.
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
    SELECT warehouse_name, strftime(shipment_date, '%Y-%m') AS month, count(*) AS finished,
           count(*) FILTER (WHERE delivery_status = 'Delayed') AS delayed
    FROM detail WHERE delivery_status IN ('Delivered', 'Delayed') GROUP BY warehouse_name, month
)
SELECT warehouse_name, month, CAST(finished AS BIGINT) AS finished, CAST(delayed AS BIGINT) AS delayed,
       CASE WHEN (CAST(finished AS HUGEINT)) IS NULL OR (CAST(finished AS HUGEINT)) = 0 OR (CAST(delayed AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(delayed AS HUGEINT) * 100) * 10)) * sign((CAST(finished AS HUGEINT))) * ((2 * abs(((CAST(delayed AS HUGEINT) * 100) * 10)) + abs((CAST(finished AS HUGEINT)))) // (2 * abs((CAST(finished AS HUGEINT))))) AS DOUBLE) / 10 END AS delay_share_pct
FROM g ORDER BY warehouse_name, month
