-- The clean rows of the batches that have not reached the star.
SELECT *, sold_at::DATE AS full_date, strftime(sold_at, '%Y%m%d')::BIGINT AS date_key
FROM {{priced_clean_rows}}
WHERE batch_id IN (SELECT batch_id FROM batch_runs WHERE gold_completed_at IS NULL)
