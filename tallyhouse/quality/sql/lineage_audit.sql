SELECT f.order_id, f.silver_id, s.bronze_id, b.mongo_id,
    CASE
        WHEN f.silver_id IS NULL THEN 'no_lineage'
        WHEN s.silver_id IS NULL THEN 'silver_missing'
        WHEN b.bronze_id IS NULL THEN 'bronze_missing'
        WHEN (f.order_id, f.quantity, f.price, f.discount, f.tax)
            <> (s.order_id, s.quantity, s.price, s.discount, s.tax) THEN 'values_differ'
        WHEN f.batch_id = s.batch_id AND s.batch_id = b.batch_id THEN 'ok'
        ELSE 'batch_differs'
    END AS verdict
FROM fact_sales f
LEFT JOIN silver_orders s ON s.silver_id = f.silver_id
LEFT JOIN bronze_orders b ON b.bronze_id = s.bronze_id
