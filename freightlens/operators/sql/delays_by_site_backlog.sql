-- delays_by_site_backlog: for each departure, all states of its site that hold at its instant are counted.
WITH c AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at NULLS FIRST, op NULLS FIRST, changed_at NULLS FIRST, shipment_id NULLS FIRST, shipment_date NULLS FIRST, delivery_date NULLS FIRST, warehouse_id NULLS FIRST, customer_id NULLS FIRST, planned_transit_days NULLS FIRST, actual_transit_days NULLS FIRST, delivery_status NULLS FIRST, shipment_value_inr NULLS FIRST, freight_revenue_inr NULLS FIRST, operational_cost_inr NULLS FIRST, profit_inr NULLS FIRST, profit_margin_pct NULLS FIRST, on_time_flag NULLS FIRST, source NULLS FIRST, note NULLS FIRST) AS rn FROM shipment_changes 
    ) WHERE rn = 1),
h AS (
    SELECT *, lead(changed_at) OVER w AS until, row_number() OVER w AS place, last_value(CASE WHEN op <> 'delete' THEN delivery_status END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS outcome
    FROM c WINDOW w AS (PARTITION BY shipment_id ORDER BY changed_at, change_id)
),
states AS (
    SELECT warehouse_id, changed_at AS since, until FROM h WHERE op <> 'delete' AND delivery_status = 'In Transit'
    UNION ALL
    SELECT s.warehouse_id, NULL, h.changed_at FROM shipments s LEFT JOIN h ON h.shipment_id = s.shipment_id AND h.place = 1 WHERE s.delivery_status = 'In Transit'
),
d AS (SELECT shipment_id, warehouse_id, changed_at, outcome FROM h WHERE place = 1 AND op = 'insert' AND warehouse_id IS NOT NULL AND outcome IN ('Delivered', 'Delayed')),
b AS (
    SELECT d.shipment_id, any_value(d.warehouse_id) AS warehouse_id, any_value(outcome) AS outcome, count(s.warehouse_id) AS backlog
    FROM d LEFT JOIN states s ON s.warehouse_id = d.warehouse_id AND (s.since IS NULL OR s.since <= d.changed_at) AND (s.until IS NULL OR s.until > d.changed_at)
    GROUP BY d.shipment_id
)
SELECT warehouse_id, count(*) FILTER (WHERE outcome = 'Delivered') AS delivered, count(*) FILTER (WHERE outcome = 'Delayed') AS delayed,
       avg(backlog) FILTER (WHERE outcome = 'Delivered') AS avg_backlog_delivered, avg(backlog) FILTER (WHERE outcome = 'Delayed') AS avg_backlog_delayed
FROM b GROUP BY warehouse_id
