SELECT batch_id, check_name, status, checked_count, failed_count, severity
FROM {{all_checks}}
WHERE layer = 'silver' AND batch_id IN (
    SELECT batch_id FROM batch_runs UNION SELECT batch_id FROM bronze_orders
    UNION SELECT batch_id FROM silver_orders UNION SELECT batch_id FROM silver_rejected)
