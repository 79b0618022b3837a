SELECT silver_orders.*, status = 'failed' AS withdrawn,
    strftime(make_timestamp(epoch_us(sold_at)), '%Y%m%d')::BIGINT AS date_key
FROM silver_orders JOIN batch_runs USING (batch_id)
WHERE gold_completed_at IS NOT NULL
