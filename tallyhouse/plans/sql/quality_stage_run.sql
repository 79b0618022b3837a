SELECT batch_id, layer, check_name, c.status, severity, checked_count, failed_count, details
FROM {{all_checks}} c JOIN batch_runs USING (batch_id)
WHERE gold_completed_at IS NOT NULL
