-- rolling_revenue_by_warehouse: DuckDB statement of the rows the Spark job returns.
WITH daily AS (
    SELECT warehouse_id, shipment_date AS ship_date, CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS revenue_day
    FROM shipments WHERE shipment_date IS NOT NULL GROUP BY warehouse_id, shipment_date
)
SELECT warehouse_id, ship_date, revenue_day,
       CAST(sum(revenue_day) OVER (PARTITION BY warehouse_id ORDER BY ship_date
            RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS revenue_30d
FROM daily
