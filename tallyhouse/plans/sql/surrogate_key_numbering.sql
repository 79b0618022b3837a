SELECT coalesce(mongo_id, '') AS mongo_id, min(doc_seq) AS first_seq,
    (SELECT coalesce(max(bronze_id), 0) FROM bronze_orders) + row_number() OVER (ORDER BY min(doc_seq)) AS bronze_id
FROM order_docs
GROUP BY 1
