SELECT silver_id, customer_key, product_key, retailer_key, address_key, payment_key, d.date_key,
    (6 - list_count([customer_key, product_key, retailer_key, address_key, payment_key, d.date_key]))::INT
        AS unresolved
FROM {{pending_rows}}
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_retailer USING (retailer_id)
LEFT JOIN dim_address USING (street, commune_ward, province_city)
LEFT JOIN dim_payment USING (payment_type, method_provider)
LEFT JOIN dim_date d USING (full_date)
