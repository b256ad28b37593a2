-- customer_cohorts: DuckDB statement of the rows the Spark job returns.
WITH act AS (
    SELECT DISTINCT customer_id, year(shipment_date) * 12 + month(shipment_date) - 1 AS m
    FROM shipments WHERE customer_id IS NOT NULL AND shipment_date IS NOT NULL
),
coh AS (SELECT customer_id, min(m) AS cm FROM act GROUP BY customer_id),
sizes AS (SELECT cm, count(*) AS cohort_size FROM coh GROUP BY cm)
SELECT printf('%04d-%02d', CAST(floor(coh.cm / 12) AS INTEGER), CAST(coh.cm % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(act.m - coh.cm AS INTEGER) AS months_since,
       CAST(sizes.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_customers
FROM act JOIN coh USING (customer_id) JOIN sizes ON sizes.cm = coh.cm
GROUP BY coh.cm, act.m - coh.cm, sizes.cohort_size
ORDER BY cohort_month, months_since
