SELECT s.silver_id, s.order_id, p.silver_id AS previous_silver_id,
    concat_ws(',', if(s.sold_at <> p.sold_at, 'sold_at', NULL), if(s.quantity <> p.quantity, 'quantity', NULL),
        if(s.price <> p.price, 'price', NULL), if(s.discount <> p.discount, 'discount', NULL),
        if(s.tax <> p.tax, 'tax', NULL), if(s.customer_id <> p.customer_id, 'customer_id', NULL)) AS changed_fields,
    s.net - p.net AS net_change
FROM {{priced_clean_rows}} s ASOF JOIN {{priced_clean_rows}} p ON s.order_id = p.order_id AND s.silver_id > p.silver_id
WHERE changed_fields <> ''
