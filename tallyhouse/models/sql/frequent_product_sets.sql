WITH RECURSIVE items AS (
    SELECT DISTINCT [customer_key, retailer_key, date_key] AS basket, product_id
    FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)
    WHERE customer_id <> 'CU-WALKIN'
), common_items AS (
    FROM items QUALIFY count(*) OVER (PARTITION BY product_id) >= 5
), subsets AS (
    SELECT basket, [product_id] AS members FROM common_items
    UNION ALL
    SELECT basket, list_append(members, product_id)
    FROM subsets JOIN common_items USING (basket)
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 5
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size, count(*) AS baskets
FROM subsets
WHERE len(members) > 1
GROUP BY members
