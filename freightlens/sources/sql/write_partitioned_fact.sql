-- write_partitioned_fact: DuckDB statement of the rows the Spark job returns.
SELECT *, strftime(shipment_date, '%Y-%m') AS ship_month FROM shipments
