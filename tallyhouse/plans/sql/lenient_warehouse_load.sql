SELECT order_id, strftime(sold_at, '%Y%m%d')::BIGINT AS date_key, quantity, price, discount, tax, customer_id,
    first_value(customer_name) OVER (PARTITION BY customer_id ORDER BY doc_seq DESC) AS customer_name,
    product_id, retailer_id
FROM {{repaired_orders}}
WHERE loadable
QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY order_id)
