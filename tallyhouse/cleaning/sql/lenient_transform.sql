SELECT doc_seq, order_id, sold_at, quantity, price, discount, tax, customer_name
FROM {{repaired_orders}}
WHERE failed_field IS NULL
