-- stored_value_audit: DuckDB statement of the rows the Spark job returns.
SELECT shipment_id, rules FROM (
    SELECT shipment_id, list_sort(list_filter([CASE WHEN coalesce(profit_inr <> freight_revenue_inr - operational_cost_inr, false) THEN 'profit_mismatch' END, CASE WHEN coalesce(CASE WHEN profit_inr IS NULL OR freight_revenue_inr IS NULL THEN NULL WHEN freight_revenue_inr > 0 THEN CAST((profit_margin_pct) * 100 AS HUGEINT) <> sign(CAST((profit_inr) * 100 AS HUGEINT)) * ((2 * abs(CAST((profit_inr) * 100 AS HUGEINT) * 100 * 100) + CAST((freight_revenue_inr) * 100 AS HUGEINT)) // (2 * CAST((freight_revenue_inr) * 100 AS HUGEINT))) ELSE profit_margin_pct <> 0 END, false) THEN 'margin_mismatch' END, CASE WHEN coalesce(CASE WHEN delivery_status IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled', 'Returned') THEN on_time_flag IS DISTINCT FROM (CASE WHEN delivery_status = 'Delivered' THEN 1 WHEN delivery_status IN ('Delayed', 'Returned', 'Cancelled') THEN 0 END) END, false) THEN 'flag_mismatch' END, CASE WHEN coalesce(CASE WHEN delivery_status IN ('Delivered', 'Delayed', 'Returned') THEN delivery_date <> shipment_date + CAST(floor(actual_transit_days) AS INTEGER) END, false) THEN 'date_mismatch' END, CASE WHEN coalesce(CASE WHEN delivery_status IN ('Delivered', 'In Transit', 'Cancelled') THEN actual_transit_days <> planned_transit_days END, false) THEN 'actual_mismatch' END, CASE WHEN coalesce(CASE WHEN delivery_status = 'Cancelled' AND shipment_value_inr IS NOT NULL AND freight_revenue_inr IS NOT NULL AND operational_cost_inr IS NOT NULL THEN shipment_value_inr <> 0 OR freight_revenue_inr <> 0 OR operational_cost_inr <> 0 END, false) THEN 'cancelled_amounts' END, CASE WHEN coalesce(CASE WHEN delivery_status = 'In Transit' THEN date_diff('day', shipment_date, DATE '2026-03-31') >= ceil(planned_transit_days) END, false) THEN 'overdue_in_transit' END], lambda x: x IS NOT NULL)) AS rules FROM shipments
) WHERE len(rules) > 0
