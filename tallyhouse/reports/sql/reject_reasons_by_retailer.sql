WITH senders AS (
    SELECT bronze_id, if(json_valid(payload), json_extract(payload, '$.retailer.retailer_id'), NULL) AS sender
    FROM bronze_orders
), counts AS (
    SELECT coalesce(if(json_type(sender) = 'VARCHAR', nullif(sender ->> '$', ''), NULL), '(unknown)') AS retailer_id,
        split_part(reject_reason, ':', 1) AS rule_name, count(*) AS rejects,
        count(DISTINCT nullif(mongo_id, '')) AS documents
    FROM (SELECT DISTINCT ON (bronze_id) * FROM silver_rejected ORDER BY rejected_id DESC)
    LEFT JOIN senders USING (bronze_id)
    GROUP BY ALL
)
SELECT *, rejects / sum(rejects) OVER (PARTITION BY retailer_id) AS reject_share FROM counts
