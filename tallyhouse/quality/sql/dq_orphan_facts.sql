WITH links AS (
    SELECT *, concat_ws(',',
        if(customer_key IN (SELECT customer_key FROM dim_customer), NULL, 'customer'),
        if(product_key IN (SELECT product_key FROM dim_product), NULL, 'product'),
        if(retailer_key IN (SELECT retailer_key FROM dim_retailer), NULL, 'retailer'),
        if(date_key IN (SELECT date_key FROM dim_date), NULL, 'date'),
        if(address_key IN (SELECT address_key FROM dim_address), NULL, 'address'),
        if(payment_key IN (SELECT payment_key FROM dim_payment), NULL, 'payment')) AS missing_dimensions
    FROM {{priced_facts}}
)
SELECT order_id, batch_id, missing_dimensions, len(split(missing_dimensions, ','))::INT AS missing_count,
    net AS net_amount
FROM links
WHERE missing_dimensions <> ''
