WITH documents AS (SELECT DISTINCT * FROM order_docs), submissions AS (
    SELECT doc_seq, mongo_id, epoch_us(written_at) AS micros,
        regexp_replace(order_id, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS order_id
    FROM {{string_order_ids}}
)
SELECT a.doc_seq AS first_seq, b.doc_seq AS second_seq, order_id, abs(a.micros - b.micros) // 1000000 AS gap_seconds
FROM submissions a JOIN submissions b USING (order_id)
WHERE order_id <> '' AND a.doc_seq < b.doc_seq AND a.mongo_id <> b.mongo_id
    AND abs(a.micros - b.micros) <= 48 * 3600 * 1000000::BIGINT
