-- validated_star_load: DuckDB statement of the rows the Spark job returns.
WITH wk AS (SELECT *, count(*) OVER (PARTITION BY warehouse_id) AS n FROM warehouses),
wa AS (
    SELECT warehouse_id FROM wk
    WHERE warehouse_id IS NOT NULL AND n = 1 AND warehouse_name IS NOT NULL AND region IS NOT NULL AND state IS NOT NULL
      AND coalesce(length(warehouse_name) <= 100, true) AND coalesce(length(region) <= 50, true) AND coalesce(length(state) <= 50, true)
),
ck AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM customers),
ca AS (
    SELECT customer_id FROM ck
    WHERE customer_id IS NOT NULL AND n = 1 AND customer_name IS NOT NULL AND customer_segment IS NOT NULL AND region IS NOT NULL
      AND coalesce(length(customer_name) <= 100, true) AND coalesce(length(customer_segment) <= 50, true) AND coalesce(length(region) <= 50, true)
      AND coalesce(customer_segment IN ('Retail', 'E-commerce', 'Wholesale', 'Enterprise'), true)
),
sk AS (SELECT *, count(*) OVER (PARTITION BY shipment_id) AS n FROM shipments)
SELECT shipment_id, shipment_date, delivery_date, warehouse_id, customer_id, planned_transit_days, actual_transit_days, delivery_status, shipment_value_inr, freight_revenue_inr, operational_cost_inr, profit_inr, profit_margin_pct, on_time_flag
FROM sk
WHERE shipment_id IS NOT NULL AND n = 1
  AND shipment_date IS NOT NULL AND warehouse_id IS NOT NULL AND customer_id IS NOT NULL AND planned_transit_days IS NOT NULL AND actual_transit_days IS NOT NULL AND delivery_status IS NOT NULL AND shipment_value_inr IS NOT NULL AND freight_revenue_inr IS NOT NULL AND operational_cost_inr IS NOT NULL AND profit_inr IS NOT NULL AND profit_margin_pct IS NOT NULL
  AND coalesce(delivery_status IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled', 'Returned'), true) AND coalesce(on_time_flag IN (0, 1), true)
  AND coalesce(shipment_value_inr >= 0, true) AND coalesce(freight_revenue_inr >= 0, true) AND coalesce(operational_cost_inr >= 0, true) AND coalesce(actual_transit_days >= 0, true) AND coalesce(planned_transit_days > 0, true)
  AND coalesce(CASE WHEN delivery_status IS NULL THEN NULL WHEN delivery_status IN ('Delivered', 'Delayed', 'Returned') THEN delivery_date IS NOT NULL WHEN delivery_status IN ('In Transit', 'Cancelled') THEN delivery_date IS NULL ELSE false END, true)
  AND warehouse_id IN (SELECT warehouse_id FROM wa)
  AND customer_id IN (SELECT customer_id FROM ca)
  AND coalesce(shipment_date BETWEEN DATE '2023-04-01' AND DATE '2026-04-14', true) AND coalesce(delivery_date BETWEEN DATE '2023-04-01' AND DATE '2026-04-14', true)
