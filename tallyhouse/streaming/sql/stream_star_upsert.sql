SELECT order_id, doc_seq, strftime(sold_at, '%Y%m%d')::BIGINT AS date_key, quantity, price, discount, tax,
    customer_id, arg_max(customer_name, doc_seq) OVER (PARTITION BY customer_id) AS customer_name,
    product_id, arg_max(product_name, doc_seq) OVER (PARTITION BY product_id) AS product_name,
    retailer_id, arg_max(retailer_name, doc_seq) OVER (PARTITION BY retailer_id) AS retailer_name,
    province_city, payment_type
FROM {{accepted_versions}}
QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY order_id)
