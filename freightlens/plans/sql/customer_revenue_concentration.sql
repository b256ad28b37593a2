-- customer_revenue_concentration: DuckDB statement of the rows the Spark job returns.
WITH per AS (
    SELECT printf('%04d-Q%d', year(shipment_date), quarter(shipment_date)) AS quarter, customer_id,
           CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS revenue
    FROM shipments
    WHERE delivery_status IS NOT NULL AND delivery_status <> 'Cancelled'
      AND customer_id IS NOT NULL AND shipment_date IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY quarter ORDER BY revenue DESC, customer_id) AS rk,
           count(*) OVER (PARTITION BY quarter) AS n
    FROM per
)
SELECT quarter, CAST(max(n) AS BIGINT) AS customers, CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CASE WHEN (CAST((sum(revenue)) * 100 AS HUGEINT)) IS NULL OR (CAST((sum(revenue)) * 100 AS HUGEINT)) = 0 OR (CAST((sum(revenue) FILTER (WHERE rk <= ceil(n * 1 / 100.0))) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((sum(revenue) FILTER (WHERE rk <= ceil(n * 1 / 100.0))) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((sum(revenue)) * 100 AS HUGEINT))) * ((2 * abs(((CAST((sum(revenue) FILTER (WHERE rk <= ceil(n * 1 / 100.0))) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((sum(revenue)) * 100 AS HUGEINT)))) // (2 * abs((CAST((sum(revenue)) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS top1_share_pct,
       CASE WHEN (CAST((sum(revenue)) * 100 AS HUGEINT)) IS NULL OR (CAST((sum(revenue)) * 100 AS HUGEINT)) = 0 OR (CAST((sum(revenue) FILTER (WHERE rk <= ceil(n * 5 / 100.0))) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((sum(revenue) FILTER (WHERE rk <= ceil(n * 5 / 100.0))) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((sum(revenue)) * 100 AS HUGEINT))) * ((2 * abs(((CAST((sum(revenue) FILTER (WHERE rk <= ceil(n * 5 / 100.0))) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((sum(revenue)) * 100 AS HUGEINT)))) // (2 * abs((CAST((sum(revenue)) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS top5_share_pct,
       CASE WHEN (CAST((sum(revenue)) * 100 AS HUGEINT)) IS NULL OR (CAST((sum(revenue)) * 100 AS HUGEINT)) = 0 OR (CAST((sum(revenue) FILTER (WHERE rk <= ceil(n * 20 / 100.0))) * 100 AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST((sum(revenue) FILTER (WHERE rk <= ceil(n * 20 / 100.0))) * 100 AS HUGEINT) * 100) * 10)) * sign((CAST((sum(revenue)) * 100 AS HUGEINT))) * ((2 * abs(((CAST((sum(revenue) FILTER (WHERE rk <= ceil(n * 20 / 100.0))) * 100 AS HUGEINT) * 100) * 10)) + abs((CAST((sum(revenue)) * 100 AS HUGEINT)))) // (2 * abs((CAST((sum(revenue)) * 100 AS HUGEINT))))) AS DOUBLE) / 10 END AS top20_share_pct
FROM ranked GROUP BY quarter ORDER BY quarter
