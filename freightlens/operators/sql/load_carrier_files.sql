-- load_carrier_files: the receipt per carrier file.
WITH parsed AS (
    SELECT source_file, line_no,
           CASE WHEN regexp_matches(regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END AS shipment_id, coalesce((regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(shipment_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL), false) AS bad_shipment_id,
           CASE WHEN regexp_matches(regexp_replace(shipment_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(TRY_STRPTIME(regexp_replace(shipment_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS shipment_date, coalesce((regexp_replace(shipment_date, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(shipment_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(TRY_STRPTIME(regexp_replace(shipment_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL), false) AS bad_shipment_date,
           CASE WHEN regexp_matches(regexp_replace(delivery_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(TRY_STRPTIME(regexp_replace(delivery_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS delivery_date, coalesce((regexp_replace(delivery_date, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(delivery_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(TRY_STRPTIME(regexp_replace(delivery_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL), false) AS bad_delivery_date,
           CASE WHEN regexp_matches(regexp_replace(warehouse_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(warehouse_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END AS warehouse_id, coalesce((regexp_replace(warehouse_id, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(warehouse_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(warehouse_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL), false) AS bad_warehouse_id,
           CASE WHEN regexp_matches(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END AS customer_id, coalesce((regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL), false) AS bad_customer_id,
           CASE WHEN regexp_matches(regexp_replace(planned_transit_days, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(planned_transit_days, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 1) AS DECIMAL(5,1)) END AS planned_transit_days, coalesce((regexp_replace(planned_transit_days, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(planned_transit_days, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(planned_transit_days, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 1) AS DECIMAL(5,1)) END) IS NULL), false) AS bad_planned_transit_days,
           CASE WHEN regexp_matches(regexp_replace(actual_transit_days, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(actual_transit_days, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 1) AS DECIMAL(5,1)) END AS actual_transit_days, coalesce((regexp_replace(actual_transit_days, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(actual_transit_days, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(actual_transit_days, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 1) AS DECIMAL(5,1)) END) IS NULL), false) AS bad_actual_transit_days,
           CASE WHEN delivery_status <> '' THEN delivery_status END AS delivery_status, coalesce(length(delivery_status) > 20, false) AS bad_delivery_status,
           CASE WHEN regexp_matches(regexp_replace(shipment_value_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(shipment_value_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS shipment_value_inr, coalesce((regexp_replace(shipment_value_inr, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(shipment_value_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(shipment_value_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END) IS NULL), false) AS bad_shipment_value_inr,
           CASE WHEN regexp_matches(regexp_replace(freight_revenue_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(freight_revenue_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS freight_revenue_inr, coalesce((regexp_replace(freight_revenue_inr, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(freight_revenue_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(freight_revenue_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END) IS NULL), false) AS bad_freight_revenue_inr,
           CASE WHEN regexp_matches(regexp_replace(operational_cost_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(operational_cost_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS operational_cost_inr, coalesce((regexp_replace(operational_cost_inr, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(operational_cost_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(operational_cost_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END) IS NULL), false) AS bad_operational_cost_inr,
           CASE WHEN regexp_matches(regexp_replace(profit_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(profit_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS profit_inr, coalesce((regexp_replace(profit_inr, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(profit_inr, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(profit_inr, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END) IS NULL), false) AS bad_profit_inr,
           CASE WHEN regexp_matches(regexp_replace(profit_margin_pct, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(profit_margin_pct, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) END AS profit_margin_pct, coalesce((regexp_replace(profit_margin_pct, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(profit_margin_pct, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(profit_margin_pct, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) END) IS NULL), false) AS bad_profit_margin_pct,
           CASE WHEN regexp_matches(regexp_replace(on_time_flag, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(on_time_flag, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END AS on_time_flag, coalesce((regexp_replace(on_time_flag, '^[ \t]+|[ \t]+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(regexp_replace(on_time_flag, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(on_time_flag, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END) IS NULL), false) AS bad_on_time_flag
    FROM shipment_csv_rows
),
wk AS (SELECT *, count(*) OVER (PARTITION BY warehouse_id) AS n FROM warehouses),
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
outcomes AS (
    SELECT *, CASE WHEN (bad_shipment_id OR bad_shipment_date OR bad_delivery_date OR bad_warehouse_id OR bad_customer_id OR bad_planned_transit_days OR bad_actual_transit_days OR bad_delivery_status OR bad_shipment_value_inr OR bad_freight_revenue_inr OR bad_operational_cost_inr OR bad_profit_inr OR bad_profit_margin_pct OR bad_on_time_flag) THEN 'unparsed' WHEN row_number() OVER (PARTITION BY (bad_shipment_id OR bad_shipment_date OR bad_delivery_date OR bad_warehouse_id OR bad_customer_id OR bad_planned_transit_days OR bad_actual_transit_days OR bad_delivery_status OR bad_shipment_value_inr OR bad_freight_revenue_inr OR bad_operational_cost_inr OR bad_profit_inr OR bad_profit_margin_pct OR bad_on_time_flag), shipment_id, shipment_date, delivery_date, warehouse_id, customer_id, planned_transit_days, actual_transit_days, delivery_status, shipment_value_inr, freight_revenue_inr, operational_cost_inr, profit_inr, profit_margin_pct, on_time_flag ORDER BY source_file, line_no) > 1 THEN 'repeated' END AS early
    FROM parsed
),
counted AS (
    SELECT *, count(*) FILTER (WHERE early IS NULL) OVER (PARTITION BY shipment_id) AS n FROM outcomes
),
final AS (
    SELECT source_file, freight_revenue_inr, coalesce(early, CASE WHEN shipment_id IS NOT NULL AND n = 1
  AND shipment_date IS NOT NULL AND warehouse_id IS NOT NULL AND customer_id IS NOT NULL AND planned_transit_days IS NOT NULL AND actual_transit_days IS NOT NULL AND delivery_status IS NOT NULL AND shipment_value_inr IS NOT NULL AND freight_revenue_inr IS NOT NULL AND operational_cost_inr IS NOT NULL AND profit_inr IS NOT NULL AND profit_margin_pct IS NOT NULL
  AND coalesce(delivery_status IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled', 'Returned'), true) AND coalesce(on_time_flag IN (0, 1), true)
  AND coalesce(shipment_value_inr >= 0, true) AND coalesce(freight_revenue_inr >= 0, true) AND coalesce(operational_cost_inr >= 0, true) AND coalesce(actual_transit_days >= 0, true) AND coalesce(planned_transit_days > 0, true)
  AND coalesce(CASE WHEN delivery_status IS NULL THEN NULL WHEN delivery_status IN ('Delivered', 'Delayed', 'Returned') THEN delivery_date IS NOT NULL WHEN delivery_status IN ('In Transit', 'Cancelled') THEN delivery_date IS NULL ELSE false END, true)
  AND warehouse_id IN (SELECT warehouse_id FROM wa)
  AND customer_id IN (SELECT customer_id FROM ca)
  AND coalesce(shipment_date BETWEEN DATE '2023-04-01' AND DATE '2026-04-14', true) AND coalesce(delivery_date BETWEEN DATE '2023-04-01' AND DATE '2026-04-14', true)
  AND shipment_id NOT IN (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL) THEN 'loaded' ELSE 'rejected' END) AS outcome
    FROM counted
)
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'unparsed') AS unparsed, count(*) FILTER (WHERE outcome = 'repeated') AS repeated,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected, count(*) FILTER (WHERE outcome = 'loaded') AS loaded,
       CAST(coalesce(sum(freight_revenue_inr) FILTER (WHERE outcome = 'loaded'), 0) AS DECIMAL(22,2)) AS loaded_revenue_inr
FROM final GROUP BY source_file
