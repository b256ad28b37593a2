-- customer_delay_exposure: DuckDB statement of the rows the Spark job returns.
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
    SELECT customer_id, customer_name, printf('%04d-Q%d', year(shipment_date), quarter(shipment_date)) AS quarter,
           CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS billed_revenue,
           CAST(coalesce(sum(freight_revenue_inr) FILTER (WHERE delivery_status = 'Delayed'), 0) AS DECIMAL(22,2)) AS delayed_revenue
    FROM extract
    WHERE delivery_status IS NOT NULL AND delivery_status <> 'Cancelled' AND shipment_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT customer_id, customer_name, quarter, billed_revenue, delayed_revenue,
       CASE WHEN (CAST((billed_revenue) * 100 AS HUGEINT)) IS NULL OR (CAST((billed_revenue) * 100 AS HUGEINT)) = 0 OR (CAST((delayed_revenue) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((delayed_revenue) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((billed_revenue) * 100 AS HUGEINT))) * ((2 * abs(((CAST((delayed_revenue) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((billed_revenue) * 100 AS HUGEINT)))) // (2 * abs((CAST((billed_revenue) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS delayed_share_pct
FROM g ORDER BY customer_id, quarter
