-- export_csv: DuckDB statement of the rows the Spark job returns.
SELECT * FROM shipments
