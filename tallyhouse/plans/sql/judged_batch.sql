-- The newest version of each document in `deliveries` under the strict rules, with its place in the batch.
WITH documents AS (
    SELECT coalesce(mongo_id, '') AS mongo_id, min(doc_seq) AS place, arg_max_null(payload, doc_seq) AS payload
    FROM deliveries
    GROUP BY 1
)
SELECT * FROM {{judged_orders}}
