WITH arrivals AS (
    SELECT DISTINCT ON (order_id) retailer_id, net,
        floor((epoch_us(written_at) - epoch_us(sold_at)) / 1e6)::BIGINT AS delay
    FROM {{accepted_versions}}
    ORDER BY doc_seq
)
SELECT retailer_id,
    CASE WHEN delay < 0 THEN 'negative' WHEN delay < 3600 THEN 'under_1h' WHEN delay < 86400 THEN 'under_1d'
         WHEN delay < 7 * 86400 THEN 'under_7d' WHEN delay < 30 * 86400 THEN 'under_30d'
         ELSE 'longer' END AS delay_band,
    count(*) AS order_count, sum(net) AS net_amount, max(delay) AS max_delay_seconds
FROM arrivals
GROUP BY ALL
