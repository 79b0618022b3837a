-- The rows of `documents` under the strict rules, with `reject_reason` and the net amount.
WITH faults AS (
    SELECT *,
        regexp_replace(order_id, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS trimmed_id,
        list_transform(decimals, lambda d: try_cast(d AS DOUBLE) < 0) AS negative,
        list_filter(['customer', 'product', 'retailer', 'address', 'payment'],
            lambda s: json_type(doc, '$.' || s) IS DISTINCT FROM 'OBJECT') AS bad_sections,
        list_filter(
            ['order_id', 'customer.customer_id', 'customer.customer_name', 'product.product_id',
             'product.product_name', 'retailer.retailer_id', 'retailer.retailer_name', 'address.street',
             'address.commune_ward', 'address.province_city', 'payment.payment_type', 'payment.method_provider'],
            lambda p: coalesce(json_extract(doc, '$.' || p)::VARCHAR, 'null')
                IN ('null', '""', '0', '0.0', '-0.0', 'false', '[]', '{}')) AS empty_paths,
        [split_part(p, '.', 2) FOR p IN empty_paths IF p <> 'order_id'] AS missing
    FROM {{parsed_orders}}
), verdicts AS (
    SELECT *,
        CASE
            WHEN doc IS NULL THEN 'payload must be a JSON object'
            WHEN coalesce(trimmed_id, '') = '' THEN 'missing order_id'
            WHEN sold_at IS NULL THEN 'invalid order fields: sold_at'
            WHEN quantity IS NULL THEN 'invalid order fields: quantity'
            WHEN price IS NULL THEN 'invalid order fields: price'
            WHEN discount IS NULL THEN 'invalid order fields: discount'
            WHEN tax IS NULL THEN 'invalid order fields: tax'
            WHEN quantity <= 0 THEN 'quantity must be greater than 0'
            WHEN negative[1] THEN 'price must be greater than or equal to 0'
            WHEN negative[2] OR negative[3] THEN 'discount and tax must be greater than or equal to 0'
            WHEN len(bad_sections) > 0 THEN 'missing or invalid ' || bad_sections[1]
            WHEN len(missing) > 0 THEN 'missing required field(s): ' || array_to_string(missing, ', ')
            WHEN quantity_in_stock IS NULL AND (doc ->> '$.product.quantity_in_stock') IS NOT NULL
                THEN 'invalid optional field: quantity_in_stock'
            WHEN retailer_rating IS NULL AND (doc ->> '$.retailer.rating') IS NOT NULL
                THEN 'invalid optional field: rating'
        END AS reject_reason
    FROM faults
)
SELECT * EXCLUDE (doc, decimals, trimmed_id, negative, bad_sections, empty_paths, missing) REPLACE (
        CASE WHEN reject_reason IS NULL THEN trimmed_id
             WHEN NOT list_contains(empty_paths, 'order_id') THEN order_id END AS order_id),
    (quantity * price::DECIMAL(24, 2) - discount + tax)::DECIMAL(38, 2) AS net
FROM verdicts
