-- dedupe_shipments: DuckDB statement of the rows the Spark job returns.
WITH d AS (SELECT DISTINCT * FROM shipments WHERE shipment_id IS NOT NULL),
ok AS (SELECT shipment_id FROM d GROUP BY shipment_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN ok USING (shipment_id)
