-- The exact number of source rows that name each customer, product and retailer.
WITH ids AS (
    SELECT unnest(['customer', 'product', 'retailer']) AS key_kind,
        unnest(json_extract(if(json_valid(payload), payload, NULL),
            ['$.customer.customer_id', '$.product.product_id', '$.retailer.retailer_id'])) AS id
    FROM order_docs
)
SELECT key_kind, id ->> '$' AS key_value, count(*) AS row_count
FROM ids
WHERE json_type(id) = 'VARCHAR' AND key_value <> ''
GROUP BY ALL
