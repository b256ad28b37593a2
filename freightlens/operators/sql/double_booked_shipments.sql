-- double_booked_shipments: pairs of ids with a matching pair of rows.
WITH s AS (
    SELECT DISTINCT shipment_id, shipment_date, warehouse_id, customer_id, shipment_value_inr AS v, freight_revenue_inr AS r FROM shipments
    WHERE shipment_date IS NOT NULL AND delivery_status <> 'Cancelled' AND shipment_value_inr > 0 AND freight_revenue_inr > 0
)
SELECT a.shipment_id AS first_shipment_id, b.shipment_id AS second_shipment_id, min(a.customer_id) AS customer_id, min(least(a.r, b.r)) AS revenue_at_risk_inr
FROM s a JOIN s b ON a.warehouse_id = b.warehouse_id AND a.customer_id = b.customer_id AND a.shipment_id < b.shipment_id
WHERE abs(a.shipment_date - b.shipment_date) <= 3 AND abs(a.v - b.v) * 100 <= greatest(a.v, b.v) AND abs(a.r - b.r) * 100 <= greatest(a.r, b.r)
GROUP BY 1, 2
