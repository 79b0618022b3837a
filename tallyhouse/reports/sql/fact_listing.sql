SELECT order_id, quantity, price, discount, tax, batch_id, silver_id, gross AS gross_amount, net AS net_amount
FROM {{priced_facts}}
