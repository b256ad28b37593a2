-- load_summary: DuckDB statement of the rows the Spark job returns.
SELECT CASE WHEN (CAST(count(on_time_flag) AS HUGEINT)) IS NULL OR (CAST(count(on_time_flag) AS HUGEINT)) = 0 OR (CAST(sum(on_time_flag) AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(((CAST(sum(on_time_flag) AS HUGEINT) * 100) * 10)) * sign((CAST(count(on_time_flag) AS HUGEINT))) * ((2 * abs(((CAST(sum(on_time_flag) AS HUGEINT) * 100) * 10)) + abs((CAST(count(on_time_flag) AS HUGEINT)))) // (2 * abs((CAST(count(on_time_flag) AS HUGEINT))))) AS DOUBLE) / 10 END AS on_time_pct,
       CAST(sum(freight_revenue_inr) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit_inr) AS DECIMAL(22,2)) AS total_profit,
       CASE WHEN (100 * CAST(count(profit_margin_pct) FILTER (WHERE freight_revenue_inr > 0) AS HUGEINT)) IS NULL OR (100 * CAST(count(profit_margin_pct) FILTER (WHERE freight_revenue_inr > 0) AS HUGEINT)) = 0 OR (CAST((sum(profit_margin_pct) FILTER (WHERE freight_revenue_inr > 0)) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(((CAST((sum(profit_margin_pct) FILTER (WHERE freight_revenue_inr > 0)) * 100 AS HUGEINT)) * 10)) * sign((100 * CAST(count(profit_margin_pct) FILTER (WHERE freight_revenue_inr > 0) AS HUGEINT))) * ((2 * abs(((CAST((sum(profit_margin_pct) FILTER (WHERE freight_revenue_inr > 0)) * 100 AS HUGEINT)) * 10)) + abs((100 * CAST(count(profit_margin_pct) FILTER (WHERE freight_revenue_inr > 0) AS HUGEINT)))) // (2 * abs((100 * CAST(count(profit_margin_pct) FILTER (WHERE freight_revenue_inr > 0) AS HUGEINT))))) AS DOUBLE) / 10 END AS avg_margin_pct
FROM shipments
