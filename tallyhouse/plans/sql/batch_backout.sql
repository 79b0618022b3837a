WITH loaded AS {{loaded_rows}}, stored AS (
    SELECT *, coalesce(batch_id IN (
        SELECT batch_id FROM batch_runs WHERE status = 'failed' AND gold_completed_at IS NOT NULL), false) AS hit
    FROM {{named_facts}}
), reverted AS (
    SELECT DISTINCT ON (order_id) * FROM loaded
    WHERE NOT withdrawn AND order_id IN (SELECT order_id FROM stored WHERE hit) ORDER BY silver_id DESC
), facts AS (
    SELECT *, 'reverted' AS action FROM reverted UNION ALL BY NAME SELECT *, 'kept' AS action FROM stored WHERE NOT hit
), customers AS (
    -- A member's values come from the best claim: its latest remaining row, the stored row, or a reverted fact's row.
    SELECT DISTINCT ON (customer_id) * FROM (
        SELECT 1 AS claim, silver_id, customer_id, customer_name, customer_membership AS membership FROM loaded
        QUALIFY NOT withdrawn AND arg_max(withdrawn, silver_id) OVER (PARTITION BY customer_id)
        UNION ALL SELECT 2, 0, customer_id, customer_name, membership FROM dim_customer
        UNION ALL SELECT 3, silver_id, customer_id, customer_name, customer_membership FROM reverted
    ) ORDER BY claim, silver_id DESC
), products AS (
    SELECT DISTINCT ON (product_id) * FROM (
        SELECT 1 AS claim, silver_id, product_id, quantity_in_stock FROM loaded
        QUALIFY NOT withdrawn AND arg_max(withdrawn, silver_id) OVER (PARTITION BY product_id)
        UNION ALL SELECT 2, 0, product_id, quantity_in_stock FROM dim_product
        UNION ALL SELECT 3, silver_id, product_id, quantity_in_stock FROM reverted
    ) ORDER BY claim, silver_id DESC
), retailers AS (
    SELECT DISTINCT ON (retailer_id) * FROM (
        SELECT 1 AS claim, silver_id, retailer_id, retailer_rating AS rating FROM loaded
        QUALIFY NOT withdrawn AND arg_max(withdrawn, silver_id) OVER (PARTITION BY retailer_id)
        UNION ALL SELECT 2, 0, retailer_id, rating FROM dim_retailer
        UNION ALL SELECT 3, silver_id, retailer_id, retailer_rating FROM reverted
    ) ORDER BY claim, silver_id DESC
)
SELECT order_id, coalesce(f.action, 'deleted') AS action,
    (b.quantity * b.price::DECIMAL(24, 2) - b.discount + b.tax)::DECIMAL(38, 2) AS net_before,
    (f.quantity * f.price::DECIMAL(24, 2) - f.discount + f.tax)::DECIMAL(38, 2) AS net_after,
    f.batch_id, f.silver_id, f.date_key,
    customer_id, c.customer_name, c.membership, product_id, p.quantity_in_stock, retailer_id, r.rating
FROM fact_sales b
LEFT JOIN facts f USING (order_id)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN retailers r USING (retailer_id)
