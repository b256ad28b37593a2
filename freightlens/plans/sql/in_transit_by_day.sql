WITH latest AS (SELECT max(shipment_date) AS day FROM shipments),
on_road AS (
  SELECT warehouse_id, shipment_value_inr, shipment_date AS first_day,
         CASE WHEN delivery_status = 'In Transit' THEN latest.day
              ELSE least(CAST(delivery_date - 1 AS DATE), latest.day) END AS last_day
  FROM shipments, latest
  WHERE shipment_date IS NOT NULL
    AND (delivery_status = 'In Transit'
         OR (delivery_status IN ('Delivered', 'Delayed', 'Returned') AND delivery_date > shipment_date))
),
days AS (
  SELECT warehouse_id, shipment_value_inr, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM on_road
)
SELECT warehouse_id, CAST(day AS DATE) AS day, count(*) AS in_transit,
       CAST(sum(shipment_value_inr) AS DECIMAL(22, 2)) AS value_in_transit_inr
FROM days
GROUP BY ALL
