SELECT doc_seq, sold_at, quantity, price, discount, tax, quantity_in_stock, retailer_rating
FROM {{judged_versions}}
