SELECT product_id, s.quantity_in_stock, sold_at AS reported_at, product_key, p.quantity_in_stock AS stored_stock,
    s.quantity_in_stock <= 0 AS out_of_stock
FROM {{accepted_versions}} s LEFT JOIN dim_product p USING (product_id)
WHERE s.quantity_in_stock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sold_at DESC, doc_seq DESC) = 1
