SELECT order_id, full_date, customer_name, product_name, retailer_name
FROM fact_sales
JOIN dim_date USING (date_key)
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_retailer USING (retailer_key)
