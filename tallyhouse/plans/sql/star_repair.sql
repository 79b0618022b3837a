WITH stored AS {{named_facts}}, sources AS (
    SELECT s.*, f.order_id IS NULL AS lost,
        if(f.order_id IS NULL, NULL, nullif(concat_ws(',',
            if(s.customer_id IS DISTINCT FROM f.customer_id, 'customer_key', NULL),
            if(s.retailer_id IS DISTINCT FROM f.retailer_id, 'retailer_key', NULL),
            if(s.product_id IS DISTINCT FROM f.product_id, 'product_key', NULL),
            if(s.quantity <> f.quantity, 'quantity', NULL),
            if(s.price <> f.price, 'price', NULL),
            if(s.discount <> f.discount, 'discount', NULL),
            if(s.tax <> f.tax, 'tax', NULL),
            if(s.date_key <> f.date_key, 'date_key', NULL),
            if([s.street, s.commune_ward, s.province_city]
                IS DISTINCT FROM [f.street, f.commune_ward, f.province_city], 'address_key', NULL),
            if([s.payment_type, s.method_provider]
                IS DISTINCT FROM [f.payment_type, f.method_provider], 'payment_key', NULL),
            if(s.batch_id IS DISTINCT FROM f.batch_id, 'batch_id', NULL),
            if(s.silver_id IS DISTINCT FROM f.silver_id, 'silver_id', NULL)), '')) AS changed_fields
    FROM (SELECT DISTINCT ON (order_id) * FROM {{loaded_rows}} ORDER BY silver_id DESC) s
    LEFT JOIN stored f ON f.order_id = s.order_id
    WHERE NOT coalesce(f.silver_id > s.silver_id, false)
), facts AS (
    SELECT *, CASE WHEN lost THEN 'restored' WHEN changed_fields IS NULL THEN 'confirmed' ELSE 'corrected' END AS action
    FROM sources
    UNION ALL BY NAME
    SELECT *, if(
        (customer_id || product_id || retailer_id || street || payment_type) IS NULL
            OR date_key NOT IN (SELECT date_key FROM dim_date UNION SELECT date_key FROM sources),
        'orphaned', 'unverified') AS action
    FROM stored ANTI JOIN sources USING (order_id)
)
SELECT order_id, action, changed_fields, quantity, price, discount, tax, date_key, batch_id, silver_id,
    customer_id, product_id, retailer_id, street, payment_type, method_provider
FROM facts
