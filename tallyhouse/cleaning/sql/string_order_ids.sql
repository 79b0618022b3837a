-- The rows of `documents` with the order id of their payload, where that is a string.
SELECT *,
    if(json_valid(payload), if(json_type(payload, '$.order_id') = 'VARCHAR', payload ->> '$.order_id', NULL), NULL)
        AS order_id
FROM documents
