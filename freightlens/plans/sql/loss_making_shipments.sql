-- loss_making_shipments: DuckDB statement of the rows the Spark job returns.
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
)
SELECT warehouse_name, delivery_status, CAST(count(*) AS BIGINT) AS loss_rows,
       CAST(sum(profit_inr) AS DECIMAL(22,2)) AS total_loss
FROM detail WHERE profit_inr < 0 GROUP BY warehouse_name, delivery_status
ORDER BY warehouse_name, delivery_status
