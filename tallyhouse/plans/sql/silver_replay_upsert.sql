WITH documents AS (
    SELECT * FROM bronze_orders
    WHERE batch_id IN (SELECT batch_id FROM batch_runs WHERE silver_completed_at IS NOT NULL)
), fresh AS (
    SELECT *, if(reject_reason IS NULL, 'clean', 'rejected') AS target FROM {{judged_orders}}
), held AS (
    SELECT 'clean' AS target, silver_id AS row_id, * FROM {{priced_clean_rows}}
    UNION ALL BY NAME
    SELECT 'rejected' AS target, rejected_id AS row_id, * FROM silver_rejected
), contents AS (
    SELECT bronze_id, target, row_id, if(target = 'rejected',
        json_array(batch_id, mongo_id, order_id, reject_reason),
        json_array(batch_id, mongo_id, payload_hash, order_id, sold_at, quantity, price, discount, tax,
            customer_id, customer_name, customer_phone_number, customer_email, customer_membership,
            product_id, product_name, product_category, product_brand, quantity_in_stock,
            retailer_id, retailer_name, retailer_phone_number, retailer_email, retailer_rating,
            street, commune_ward, province_city, payment_type, method_provider)) AS content
    FROM (FROM fresh UNION ALL BY NAME FROM held)
)
SELECT bronze_id, target,
    CASE WHEN count(row_id) = 0 THEN 'inserted' WHEN count(row_id) > 1 THEN 'deduplicated'
         WHEN count(DISTINCT content) > 1 THEN 'updated' ELSE 'unchanged' END AS action,
    min(row_id) AS kept_id
FROM contents
GROUP BY bronze_id, target
HAVING count(row_id) < count(*)
