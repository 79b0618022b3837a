-- Each version in the source under the forgiving rules, with `failed_field` and whether it is `loadable`.
WITH documents AS (SELECT DISTINCT * FROM order_docs), repaired AS (
    SELECT * REPLACE (
        if(NOT json_exists(doc, '$.price'), 0, price)::DECIMAL(12, 2) AS price,
        if(NOT json_exists(doc, '$.quantity') OR quantity < 1, 1, quantity) AS quantity,
        array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(customer_name, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'),
                '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.|^$'),
            lambda run: upper(run[1]) || lower(run[2:])), '') AS customer_name)
    FROM {{parsed_orders}}
)
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'payload'
        WHEN sold_at IS NULL THEN 'sold_at'
        WHEN price IS NULL THEN 'price'
        WHEN discount IS NULL THEN 'discount'
        WHEN tax IS NULL THEN 'tax'
        WHEN quantity IS NULL THEN 'quantity'
        WHEN json_exists(doc, '$.customer')
            AND json_type(doc, '$.customer.customer_name') IS DISTINCT FROM 'VARCHAR' THEN 'customer'
    END AS failed_field,
    failed_field IS NULL AND least(price, discount, tax) >= 0
        AND list_count([order_id, customer_id, customer_name, product_id, product_name, retailer_id, retailer_name,
                        street, commune_ward, province_city, payment_type, method_provider]) = 12
        AND (quantity_in_stock IS NULL) = ((doc ->> '$.product.quantity_in_stock') IS NULL)
        AND (retailer_rating IS NULL) = ((doc ->> '$.retailer.rating') IS NULL) AS loadable
FROM repaired
