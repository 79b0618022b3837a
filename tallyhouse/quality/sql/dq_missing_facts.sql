SELECT s.silver_id, s.batch_id, s.order_id,
    CASE WHEN f.order_id IS NULL THEN 'absent' WHEN f.silver_id > s.silver_id THEN 'superseded' ELSE 'mislinked' END
        AS cause,
    f.silver_id AS fact_silver_id
FROM silver_orders s LEFT JOIN fact_sales f ON f.order_id = s.order_id
WHERE s.batch_id IN (SELECT batch_id FROM batch_runs WHERE gold_completed_at IS NOT NULL)
    AND NOT EXISTS (FROM fact_sales own WHERE own.silver_id = s.silver_id AND own.batch_id = s.batch_id)
