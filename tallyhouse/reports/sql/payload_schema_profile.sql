WITH RECURSIVE members AS (
    SELECT DISTINCT doc_seq, date_trunc('month', make_timestamp(epoch_us(written_at)))::DATE AS written_month,
        '$' AS json_path, if(json_valid(payload), payload, NULL)::JSON AS value
    FROM order_docs
    UNION ALL
    SELECT doc_seq, written_month, json_path || '.' || unnest(json_keys(value)), unnest(json_extract(value, '$.*'))
    FROM members
    WHERE json_type(value) = 'OBJECT'
)
SELECT written_month, json_path,
    CASE WHEN value IS NULL THEN 'invalid' WHEN json_type(value) = 'VARCHAR' THEN 'string'
         WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(json_type(value))
    END AS json_type,
    count(DISTINCT doc_seq) AS documents, min(doc_seq) AS first_doc_seq
FROM members
GROUP BY ALL
