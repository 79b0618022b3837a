WITH documents AS (
    SELECT 'order_docs' AS table_name, payload FROM order_docs
    UNION ALL SELECT 'bronze_orders', payload FROM bronze_orders
), ids AS (
    SELECT table_name, order_id FROM {{string_order_ids}}
    UNION ALL SELECT 'silver_orders', order_id FROM silver_orders
    UNION ALL SELECT 'silver_rejected', order_id FROM silver_rejected
    UNION ALL SELECT 'fact_sales', order_id FROM fact_sales
)
SELECT table_name, count(ids.table_name) AS rows_before,
    count(*) FILTER (regexp_matches(order_id, '^[\s\pZ\v\x85]*ORD-SCALE-')) AS rows_deleted,
    rows_before - rows_deleted AS rows_after
FROM unnest(['order_docs', 'bronze_orders', 'silver_orders', 'silver_rejected', 'fact_sales']) purged(table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
