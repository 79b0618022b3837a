WITH held AS (
    WITH documents AS (
        FROM bronze_orders
        WHERE batch_id = (
            SELECT batch_id FROM batch_runs WHERE bronze_completed_at IS NOT NULL
            ORDER BY started_at DESC, batch_id DESC LIMIT 1)
    )
    SELECT DISTINCT ON (order_id) * FROM {{string_order_ids}}
    WHERE NOT starts_with(order_id, 'ORD-SCALE-')
    ORDER BY bronze_id DESC
), incoming AS (
    WITH documents AS (FROM order_docs)
    SELECT DISTINCT ON (order_id) * FROM {{string_order_ids}} WHERE order_id IS NOT NULL ORDER BY doc_seq DESC
)
SELECT order_id,
    CASE WHEN incoming.doc_seq IS NULL THEN 'kept' WHEN bronze_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    coalesce(held.mongo_id, incoming.mongo_id) AS mongo_id,
    coalesce(incoming.payload, held.payload) AS payload
FROM held FULL JOIN incoming USING (order_id)
