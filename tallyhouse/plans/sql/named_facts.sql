-- The stored facts with the natural keys of their members, null where a key points nowhere.
SELECT fact_sales.*, customer_id, product_id, retailer_id, street, commune_ward, province_city,
    payment_type, method_provider
FROM fact_sales
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_retailer USING (retailer_key)
LEFT JOIN dim_address USING (address_key)
LEFT JOIN dim_payment USING (payment_key)
