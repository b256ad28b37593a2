-- reopened_shipments: changes to In Transit whose direct predecessor is finished.
WITH c AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at NULLS FIRST, op NULLS FIRST, changed_at NULLS FIRST, shipment_id NULLS FIRST, shipment_date NULLS FIRST, delivery_date NULLS FIRST, warehouse_id NULLS FIRST, customer_id NULLS FIRST, planned_transit_days NULLS FIRST, actual_transit_days NULLS FIRST, delivery_status NULLS FIRST, shipment_value_inr NULLS FIRST, freight_revenue_inr NULLS FIRST, operational_cost_inr NULLS FIRST, profit_inr NULLS FIRST, profit_margin_pct NULLS FIRST, on_time_flag NULLS FIRST, source NULLS FIRST, note NULLS FIRST) AS rn FROM shipment_changes 
    ) WHERE rn = 1),
stored AS (
    SELECT shipment_id, min(delivery_status) AS status FROM shipments GROUP BY shipment_id
    HAVING min(delivery_status) = max(delivery_status) AND count(delivery_status) = count(*)
),
e AS (
    SELECT shipment_id, change_id, changed_at, source, CASE WHEN op <> 'delete' THEN delivery_status END AS status FROM c
    UNION ALL
    SELECT shipment_id, NULL, TIMESTAMPTZ '1900-01-01 00:00:00+00', NULL, status FROM stored
),
o AS (
    SELECT *, lag(status) OVER w AS finished_status, lag(source) OVER w AS finished_source,
           min(changed_at) FILTER (WHERE status IN ('Delivered', 'Delayed', 'Cancelled', 'Returned')) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS finished_again_at
    FROM e WINDOW w AS (PARTITION BY shipment_id ORDER BY changed_at, change_id)
)
SELECT shipment_id, change_id, finished_status, finished_source, changed_at AS reopened_at, finished_again_at
FROM o WHERE change_id IS NOT NULL AND status = 'In Transit' AND finished_status IN ('Delivered', 'Delayed', 'Cancelled', 'Returned')
