-- shipment_status_history: DuckDB statement of the rows the Spark job returns.
WITH d AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at NULLS FIRST, op NULLS FIRST, changed_at NULLS FIRST, shipment_id NULLS FIRST, shipment_date NULLS FIRST, delivery_date NULLS FIRST, warehouse_id NULLS FIRST, customer_id NULLS FIRST, planned_transit_days NULLS FIRST, actual_transit_days NULLS FIRST, delivery_status NULLS FIRST, shipment_value_inr NULLS FIRST, freight_revenue_inr NULLS FIRST, operational_cost_inr NULLS FIRST, profit_inr NULLS FIRST, profit_margin_pct NULLS FIRST, on_time_flag NULLS FIRST, source NULLS FIRST, note NULLS FIRST) AS rn FROM shipment_changes 
    ) WHERE rn = 1)
SELECT shipment_id, change_id, op, CASE WHEN op <> 'delete' THEN delivery_status END AS delivery_status,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       (lead(change_id) OVER w IS NULL AND op <> 'delete') AS is_current
FROM d
WINDOW w AS (PARTITION BY shipment_id ORDER BY changed_at, change_id)
