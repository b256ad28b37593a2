-- build_fact_from_bookings: DuckDB statement of the rows the Spark job returns.
WITH b AS (
    SELECT *, CASE WHEN planned_days IS NULL THEN NULL ELSE least(greatest(planned_days, 1), 10) END AS p
    FROM (SELECT DISTINCT * FROM bookings)
),
s AS (
    SELECT *, CASE
        WHEN recorded_status IN ('Cancelled', 'Returned', 'Delayed') THEN recorded_status
        WHEN p IS NULL OR shipment_date IS NULL THEN NULL
        WHEN date_diff('day', shipment_date, DATE '2026-03-31') < ceil(p) THEN 'In Transit'
        ELSE 'Delivered' END AS delivery_status
    FROM b
),
t AS (
    SELECT *, CAST(round(p, 1) AS DECIMAL(5,1)) AS planned_transit_days,
           CASE WHEN delivery_status IN ('Delayed', 'Returned') THEN CAST(round(p + slip_days, 1) AS DECIMAL(5,1))
                ELSE CAST(round(p, 1) AS DECIMAL(5,1)) END AS actual_transit_days
    FROM s
),
f AS (
    SELECT *, CAST(CASE WHEN delivery_status = 'Delivered' THEN 1
                        WHEN delivery_status IN ('Delayed', 'Returned', 'Cancelled') THEN 0 END AS INTEGER) AS on_time_flag,
           CASE WHEN delivery_status IN ('Delivered', 'Delayed', 'Returned')
                THEN shipment_date + CAST(floor(actual_transit_days) AS INTEGER) END AS delivery_date,
           CAST(round(base_freight + 0.03 * declared_value, 2) AS DECIMAL(12,2)) AS priced_revenue
    FROM t
),
c AS (
    SELECT *, CAST(round(priced_revenue * (base_cost_ratio
                 + CASE WHEN delivery_status = 'Delayed' THEN delay_penalty ELSE 0 END
                 + CASE WHEN delivery_status = 'Returned' THEN return_penalty ELSE 0 END), 2) AS DECIMAL(12,2)) AS priced_cost
    FROM f
),
z AS (
    SELECT *,
           CAST(CASE WHEN delivery_status = 'Cancelled' THEN 0 ELSE declared_value END AS DECIMAL(12,2)) AS shipment_value_inr,
           CAST(CASE WHEN delivery_status = 'Cancelled' THEN 0 ELSE priced_revenue END AS DECIMAL(12,2)) AS freight_revenue_inr,
           CAST(CASE WHEN delivery_status = 'Cancelled' THEN 0 ELSE priced_cost END AS DECIMAL(12,2)) AS operational_cost_inr
    FROM c
),
pr AS (
    SELECT *, CAST(freight_revenue_inr - operational_cost_inr AS DECIMAL(12,2)) AS profit_inr FROM z
),
m AS (
    SELECT *, CASE WHEN freight_revenue_inr > 0
        THEN TRY_CAST(CAST((sign(CAST((profit_inr) * 100 AS HUGEINT) * 100 * 100) * ((2 * abs(CAST((profit_inr) * 100 AS HUGEINT) * 100 * 100) + CAST((freight_revenue_inr) * 100 AS HUGEINT)) // (2 * CAST((freight_revenue_inr) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(5,2))
        ELSE CAST(0 AS DECIMAL(5,2)) END AS profit_margin_pct
    FROM pr
)
SELECT booking_id AS shipment_id, shipment_date, delivery_date, warehouse_id, customer_id,
       planned_transit_days, actual_transit_days, delivery_status, shipment_value_inr,
       freight_revenue_inr, operational_cost_inr, profit_inr, profit_margin_pct, on_time_flag
FROM m
