-- The product dimension after the pending rows. The key of a new member is null here.
WITH newest AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, product_category, product_brand, quantity_in_stock
    FROM {{pending_rows}}
    ORDER BY silver_id DESC
), changed AS (
    FROM newest EXCEPT SELECT * EXCLUDE (product_key) FROM dim_product
)
SELECT product_key, changed.*, if(product_key IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN dim_product USING (product_id)
UNION ALL
SELECT *, 'unchanged' FROM dim_product ANTI JOIN changed USING (product_id)
