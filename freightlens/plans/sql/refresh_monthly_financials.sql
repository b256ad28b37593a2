-- refresh_monthly_financials: monthly figures before and after the change feed is merged.
WITH c AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at NULLS FIRST, op NULLS FIRST, changed_at NULLS FIRST, shipment_id NULLS FIRST, shipment_date NULLS FIRST, delivery_date NULLS FIRST, warehouse_id NULLS FIRST, customer_id NULLS FIRST, planned_transit_days NULLS FIRST, actual_transit_days NULLS FIRST, delivery_status NULLS FIRST, shipment_value_inr NULLS FIRST, freight_revenue_inr NULLS FIRST, operational_cost_inr NULLS FIRST, profit_inr NULLS FIRST, profit_margin_pct NULLS FIRST, on_time_flag NULLS FIRST, source NULLS FIRST, note NULLS FIRST) AS rn FROM shipment_changes 
    ) WHERE rn = 1),
w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c
    ) WHERE rn = 1
),
after_rows AS (SELECT shipment_id, shipment_date, delivery_date, warehouse_id, customer_id, planned_transit_days, actual_transit_days, delivery_status, shipment_value_inr, freight_revenue_inr, operational_cost_inr, profit_inr, profit_margin_pct, on_time_flag FROM shipments s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.shipment_id = s.shipment_id)
UNION ALL
SELECT shipment_id, shipment_date, delivery_date, warehouse_id, customer_id, planned_transit_days, actual_transit_days, delivery_status, shipment_value_inr, freight_revenue_inr, operational_cost_inr, profit_inr, profit_margin_pct, on_time_flag FROM w WHERE op <> 'delete'),
every AS (
    SELECT 'before' AS side, shipment_date, warehouse_id, customer_id, delivery_status, freight_revenue_inr, profit_inr FROM shipments
    UNION ALL
    SELECT 'after', shipment_date, warehouse_id, customer_id, delivery_status, freight_revenue_inr, profit_inr FROM after_rows
),
m AS (
    SELECT strftime(shipment_date, '%Y-%m') AS month,
           coalesce(sum(freight_revenue_inr) FILTER (WHERE side = 'before'), 0) AS rb, coalesce(sum(freight_revenue_inr) FILTER (WHERE side = 'after'), 0) AS ra,
           coalesce(sum(profit_inr) FILTER (WHERE side = 'before'), 0) AS pb, coalesce(sum(profit_inr) FILTER (WHERE side = 'after'), 0) AS pa
    FROM every JOIN warehouses USING (warehouse_id) JOIN customers USING (customer_id)
    WHERE shipment_date IS NOT NULL AND delivery_status <> 'Cancelled'
    GROUP BY 1
)
SELECT month, CAST(rb AS DECIMAL(22,2)) AS revenue_before, CAST(ra AS DECIMAL(22,2)) AS revenue_after, CAST(ra - rb AS DECIMAL(23,2)) AS revenue_change,
       CAST(pb AS DECIMAL(22,2)) AS profit_before, CAST(pa AS DECIMAL(22,2)) AS profit_after, CAST(pa - pb AS DECIMAL(23,2)) AS profit_change
FROM m
