-- kpi_report_batch: DuckDB statement of the rows the Spark job returns.
SELECT 'on_time_by_warehouse' AS report, CAST(count(*) AS BIGINT) AS rows FROM (WITH detail AS (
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
ORDER BY on_time_pct DESC, warehouse_name)
UNION ALL
SELECT 'monthly_financials' AS report, CAST(count(*) AS BIGINT) AS rows FROM (WITH detail AS (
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
    SELECT ship_year, ship_month_num, min(ship_month_name) AS ship_month_name,
           CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(profit_inr) AS DECIMAL(22,2)) AS total_profit
    FROM detail WHERE delivery_status IS NOT NULL AND delivery_status <> 'Cancelled'
    GROUP BY ship_year, ship_month_num
),
p AS (
    SELECT *, lag(total_revenue) OVER (w) AS prev_revenue FROM m
    WINDOW w AS (ORDER BY ship_year, ship_month_num)
)
SELECT ship_month_name, total_revenue, total_profit,
       CASE WHEN (CAST((total_revenue) * 100 AS HUGEINT)) IS NULL OR (CAST((total_revenue) * 100 AS HUGEINT)) = 0 OR (CAST((total_profit) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((total_profit) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((total_revenue) * 100 AS HUGEINT))) * ((2 * abs(((CAST((total_profit) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((total_revenue) * 100 AS HUGEINT)))) // (2 * abs((CAST((total_revenue) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS profit_margin_pct,
       CAST(total_revenue - prev_revenue AS DECIMAL(23,2)) AS mom_revenue_change,
       CASE WHEN (CAST((prev_revenue) * 100 AS HUGEINT)) IS NULL OR (CAST((prev_revenue) * 100 AS HUGEINT)) = 0 OR (CAST((total_revenue - prev_revenue) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((total_revenue - prev_revenue) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((prev_revenue) * 100 AS HUGEINT))) * ((2 * abs(((CAST((total_revenue - prev_revenue) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((prev_revenue) * 100 AS HUGEINT)))) // (2 * abs((CAST((prev_revenue) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS mom_growth_pct
FROM p
ORDER BY ship_year, ship_month_num)
UNION ALL
SELECT 'status_by_region' AS report, CAST(count(*) AS BIGINT) AS rows FROM (WITH detail AS (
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
SELECT warehouse_region,
       CAST(count(*) FILTER (WHERE delivery_status = 'Delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE delivery_status = 'Delayed') AS BIGINT) AS delayed,
       CAST(count(*) FILTER (WHERE delivery_status = 'In Transit') AS BIGINT) AS in_transit,
       CAST(count(*) FILTER (WHERE delivery_status = 'Cancelled') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE delivery_status = 'Returned') AS BIGINT) AS returned,
       CAST(count(*) AS BIGINT) AS total
FROM detail GROUP BY warehouse_region ORDER BY warehouse_region)
UNION ALL
SELECT 'segment_profitability' AS report, CAST(count(*) AS BIGINT) AS rows FROM (WITH detail AS (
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
    SELECT customer_segment, CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(profit_inr) AS DECIMAL(22,2)) AS total_profit
    FROM detail WHERE delivery_status IS NOT NULL AND delivery_status <> 'Cancelled' GROUP BY customer_segment
)
SELECT customer_segment, total_revenue, total_profit,
       CASE WHEN (CAST((total_revenue) * 100 AS HUGEINT)) IS NULL OR (CAST((total_revenue) * 100 AS HUGEINT)) = 0 OR (CAST((total_profit) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((total_profit) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((total_revenue) * 100 AS HUGEINT))) * ((2 * abs(((CAST((total_profit) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((total_revenue) * 100 AS HUGEINT)))) // (2 * abs((CAST((total_revenue) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS profit_margin_pct
FROM g ORDER BY total_profit DESC, customer_segment)
UNION ALL
SELECT 'top_customers' AS report, CAST(count(*) AS BIGINT) AS rows FROM (WITH detail AS (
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
    SELECT customer_name, customer_segment, CAST(sum(profit_inr) AS DECIMAL(22,2)) AS total_profit
    FROM detail WHERE delivery_status IS NOT NULL AND delivery_status <> 'Cancelled' GROUP BY customer_name, customer_segment
),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_profit DESC) AS INTEGER) AS rnk FROM g)
SELECT customer_name, customer_segment, total_profit, rnk FROM r WHERE rnk <= 10)
UNION ALL
SELECT 'transit_delay_by_warehouse' AS report, CAST(count(*) AS BIGINT) AS rows FROM (WITH detail AS (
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
FROM g ORDER BY avg_delay_days DESC, warehouse_name)
UNION ALL
SELECT 'period_summary' AS report, CAST(count(*) AS BIGINT) AS rows FROM (WITH detail AS (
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
    SELECT warehouse_name, count(*) AS total_shipments,
           CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(profit_inr) AS DECIMAL(22,2)) AS total_profit,
           sum(on_time_flag) AS flag_sum, count(on_time_flag) AS flag_n
    FROM detail WHERE shipment_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
    GROUP BY warehouse_name
)
SELECT warehouse_name, CAST(total_shipments AS BIGINT) AS total_shipments, total_revenue, total_profit,
       CASE WHEN (CAST((total_revenue) * 100 AS HUGEINT)) IS NULL OR (CAST((total_revenue) * 100 AS HUGEINT)) = 0 OR (CAST((total_profit) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((total_profit) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((total_revenue) * 100 AS HUGEINT))) * ((2 * abs(((CAST((total_profit) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((total_revenue) * 100 AS HUGEINT)))) // (2 * abs((CAST((total_revenue) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS profit_margin_pct,
       CASE WHEN (CAST(flag_n AS HUGEINT)) IS NULL OR (CAST(flag_n AS HUGEINT)) = 0 OR (CAST(flag_sum AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(flag_sum AS HUGEINT) * 100) * 10)) * sign((CAST(flag_n AS HUGEINT))) * ((2 * abs(((CAST(flag_sum AS HUGEINT) * 100) * 10)) + abs((CAST(flag_n AS HUGEINT)))) // (2 * abs((CAST(flag_n AS HUGEINT))))) AS DOUBLE) / 10 END AS on_time_pct
FROM g ORDER BY total_revenue DESC, warehouse_name)
UNION ALL
SELECT 'status_summary' AS report, CAST(count(*) AS BIGINT) AS rows FROM (WITH detail AS (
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
SELECT warehouse_name, warehouse_region, delivery_status, CAST(count(*) AS BIGINT) AS shipment_count,
       CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS total_revenue
FROM detail GROUP BY warehouse_name, warehouse_region, delivery_status
ORDER BY warehouse_name, delivery_status, warehouse_region)
UNION ALL
SELECT 'inactive_customers' AS report, CAST(count(*) AS BIGINT) AS rows FROM (SELECT c.customer_name, c.customer_segment
FROM customers c
WHERE NOT EXISTS (
    SELECT 1 FROM shipments s
    WHERE s.customer_id = c.customer_id
      AND s.shipment_date >= (SELECT max(shipment_date) FROM shipments) - INTERVAL 30 DAY
))
