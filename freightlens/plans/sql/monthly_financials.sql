-- monthly_financials: DuckDB statement of the rows the Spark job returns.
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
ORDER BY ship_year, ship_month_num
