-- repair_star_categories: values that are not proper, and their repair.
WITH proper AS (
    SELECT 'delivery_status' AS column_name, unnest(['Delivered', 'In Transit', 'Delayed', 'Cancelled', 'Returned']) AS value
    UNION ALL SELECT 'customer_segment', unnest(['Retail', 'E-commerce', 'Wholesale', 'Enterprise'])
    UNION ALL SELECT 'region', unnest(['North', 'South', 'East', 'West', 'Central'])
),
stored AS (
    SELECT 'warehouses' AS table_name, 'region' AS column_name, region AS stored_value FROM warehouses
    UNION ALL SELECT 'customers', 'region', region FROM customers
    UNION ALL SELECT 'customers', 'customer_segment', customer_segment FROM customers
    UNION ALL SELECT 'shipments', 'delivery_status', delivery_status FROM shipments
)
SELECT table_name, s.column_name, stored_value, min(p.value) AS repaired_value, count(*) AS rows
FROM stored s LEFT JOIN proper p
  ON p.column_name = s.column_name AND lower(p.value) = translate(trim(stored_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE stored_value IS NOT NULL AND (s.column_name, stored_value) NOT IN (SELECT column_name, value FROM proper)
GROUP BY table_name, s.column_name, stored_value
