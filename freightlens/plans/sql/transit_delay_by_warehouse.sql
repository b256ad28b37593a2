-- transit_delay_by_warehouse: DuckDB statement of the rows the Spark job returns.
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
    SELECT warehouse_name, sum(planned_transit_days) AS sp, count(planned_transit_days) AS cp, sum(actual_transit_days) AS sa, count(actual_transit_days) AS ca
    FROM detail WHERE delivery_status IN ('Delivered', 'Delayed') GROUP BY warehouse_name
)
SELECT warehouse_name,
       CASE WHEN (10 * CAST(cp AS HUGEINT)) IS NULL OR (10 * CAST(cp AS HUGEINT)) = 0 OR (CAST((sp) * 10 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(((CAST((sp) * 10 AS HUGEINT)) * 100)) * sign((10 * CAST(cp AS HUGEINT))) * ((2 * abs(((CAST((sp) * 10 AS HUGEINT)) * 100)) + abs((10 * CAST(cp AS HUGEINT)))) // (2 * abs((10 * CAST(cp AS HUGEINT))))) AS DOUBLE) / 100 END AS avg_planned_days,
       CASE WHEN (10 * CAST(ca AS HUGEINT)) IS NULL OR (10 * CAST(ca AS HUGEINT)) = 0 OR (CAST((sa) * 10 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(((CAST((sa) * 10 AS HUGEINT)) * 100)) * sign((10 * CAST(ca AS HUGEINT))) * ((2 * abs(((CAST((sa) * 10 AS HUGEINT)) * 100)) + abs((10 * CAST(ca AS HUGEINT)))) // (2 * abs((10 * CAST(ca AS HUGEINT))))) AS DOUBLE) / 100 END AS avg_actual_days,
       CASE WHEN (10 * CAST(ca AS HUGEINT) * cp) IS NULL OR (10 * CAST(ca AS HUGEINT) * cp) = 0 OR ((CAST((sa) * 10 AS HUGEINT) * cp - CAST((sp) * 10 AS HUGEINT) * ca)) IS NULL THEN NULL ELSE CAST(sign((((CAST((sa) * 10 AS HUGEINT) * cp - CAST((sp) * 10 AS HUGEINT) * ca)) * 100)) * sign((10 * CAST(ca AS HUGEINT) * cp)) * ((2 * abs((((CAST((sa) * 10 AS HUGEINT) * cp - CAST((sp) * 10 AS HUGEINT) * ca)) * 100)) + abs((10 * CAST(ca AS HUGEINT) * cp))) // (2 * abs((10 * CAST(ca AS HUGEINT) * cp)))) AS DOUBLE) / 100 END AS avg_delay_days
FROM g ORDER BY avg_delay_days DESC, warehouse_name
