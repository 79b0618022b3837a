SELECT layer, batch_id, key_value, count(*) AS copies, count(*) - 1 AS excess, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT 'bronze' AS layer, batch_id, mongo_id AS key_value, bronze_id AS id FROM bronze_orders
    UNION ALL SELECT 'silver', batch_id, order_id, silver_id FROM silver_orders)
GROUP BY ALL
HAVING count(*) > 1
