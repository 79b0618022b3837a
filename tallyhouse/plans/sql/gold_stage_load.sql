WITH pending AS {{pending_rows}}, facts AS (
    (SELECT DISTINCT ON (order_id) * FROM pending ORDER BY silver_id DESC)
    UNION ALL BY NAME
    FROM {{named_facts}} ANTI JOIN pending USING (order_id)
)
SELECT order_id, quantity, price, discount, tax, date_key, batch_id, silver_id, d.full_date,
    customer_id, c.customer_name, product_id, p.product_name, retailer_id, r.retailer_name,
    street, commune_ward, province_city, payment_type, method_provider
FROM facts
LEFT JOIN {{dim_date_upsert}} d USING (date_key)
LEFT JOIN {{updated_customers}} c USING (customer_id)
LEFT JOIN {{updated_products}} p USING (product_id)
LEFT JOIN {{updated_retailers}} r USING (retailer_id)
