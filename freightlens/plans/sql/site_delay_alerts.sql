-- site_delay_alerts: DuckDB statement of the rows the Spark job returns.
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
m AS (
    SELECT warehouse_name, strftime(shipment_date, '%Y-%m') AS month,
           CAST(count(*) AS HUGEINT) AS f, CAST(count(*) FILTER (WHERE delivery_status = 'Delayed') AS HUGEINT) AS d
    FROM detail WHERE delivery_status IN ('Delivered', 'Delayed') GROUP BY 1, 2
),
t AS (
    SELECT *, sum(d) OVER w AS pd, sum(f) OVER w AS pf, count(*) OVER w AS history
    FROM m WINDOW w AS (PARTITION BY warehouse_name ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT warehouse_name, month,
       CASE WHEN (f) IS NULL OR (f) = 0 OR (d * 100) IS NULL THEN NULL ELSE CAST(sign(((d * 100) * 10)) * sign((f)) * ((2 * abs(((d * 100) * 10)) + abs((f))) // (2 * abs((f)))) AS DOUBLE) / 10 END AS delay_share_pct,
       CASE WHEN (pf) IS NULL OR (pf) = 0 OR (pd * 100) IS NULL THEN NULL ELSE CAST(sign(((pd * 100) * 10)) * sign((pf)) * ((2 * abs(((pd * 100) * 10)) + abs((pf))) // (2 * abs((pf)))) AS DOUBLE) / 10 END AS trailing_share_pct,
       CASE WHEN (f * pf) IS NULL OR (f * pf) = 0 OR (100 * (d * pf - pd * f)) IS NULL THEN NULL ELSE CAST(sign(((100 * (d * pf - pd * f)) * 10)) * sign((f * pf)) * ((2 * abs(((100 * (d * pf - pd * f)) * 10)) + abs((f * pf))) // (2 * abs((f * pf)))) AS DOUBLE) / 10 END AS rise_points
FROM t
WHERE history = 3 AND 100 * (d * pf - pd * f) > 5 * f * pf
ORDER BY warehouse_name, month
