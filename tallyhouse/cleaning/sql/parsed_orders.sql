-- The rows of `documents` with their payload as `doc`, null unless it is an object, and its typed values.
WITH objects AS (
    SELECT *, if(json_valid(payload), if(json_type(payload) = 'OBJECT', payload, NULL), NULL)::JSON AS doc
    FROM documents
), converted AS (
    SELECT *,
        list_transform(json_extract(doc, ['$.quantity', '$.product.quantity_in_stock']), lambda v:
            CASE json_type(v)
                WHEN 'BOOLEAN' THEN if(v::VARCHAR = 'true', 1, 0)
                WHEN 'VARCHAR' THEN try_cast(regexp_extract(v ->> '$', '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS INT)
                ELSE try_cast(trunc(try_cast(v::VARCHAR AS DOUBLE)) AS INT)
            END) AS integers,
        list_transform(json_extract_string(doc, ['$.price', '$.discount', '$.tax', '$.retailer.rating']), lambda t:
            regexp_extract(t, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1)) AS decimals,
        regexp_extract(
            doc ->> 'sold_at',
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d{1,6})?)?)(?:Z|([+-])(\d\d):(\d\d))?)?$',
            ['day', 'clock', 'sign', 'hours', 'minutes']) AS sold
    FROM objects
)
SELECT * EXCLUDE (integers, sold),
    try_cast(trim(sold.day || ' ' || sold.clock) AS TIMESTAMP) - to_minutes(coalesce(
        try_cast(sold.sign || sold.hours AS INT) * 60 + try_cast(sold.sign || sold.minutes AS INT), 0)) AS sold_at,
    integers[1] AS quantity,
    try_cast(decimals[1] AS DECIMAL(12, 2)) AS price,
    try_cast(if(NOT json_exists(doc, '$.discount'), '0', decimals[2]) AS DECIMAL(12, 2)) AS discount,
    try_cast(if(NOT json_exists(doc, '$.tax'), '0', decimals[3]) AS DECIMAL(12, 2)) AS tax,
    integers[2] AS quantity_in_stock,
    try_cast(decimals[4] AS DECIMAL(3, 2)) AS retailer_rating,
    doc ->> '$.order_id' AS order_id,
    doc ->> '$.customer.customer_id' AS customer_id,
    doc ->> '$.customer.customer_name' AS customer_name,
    doc ->> '$.customer.phone_number' AS customer_phone_number,
    doc ->> '$.customer.email' AS customer_email,
    doc ->> '$.customer.membership' AS customer_membership,
    doc ->> '$.product.product_id' AS product_id,
    doc ->> '$.product.product_name' AS product_name,
    doc ->> '$.product.product_category' AS product_category,
    doc ->> '$.product.product_brand' AS product_brand,
    doc ->> '$.retailer.retailer_id' AS retailer_id,
    doc ->> '$.retailer.retailer_name' AS retailer_name,
    doc ->> '$.retailer.phone_number' AS retailer_phone_number,
    doc ->> '$.retailer.email' AS retailer_email,
    doc ->> '$.address.street' AS street,
    doc ->> '$.address.commune_ward' AS commune_ward,
    doc ->> '$.address.province_city' AS province_city,
    doc ->> '$.payment.payment_type' AS payment_type,
    doc ->> '$.payment.method_provider' AS method_provider
FROM converted
