SELECT batch_id, check_name, status, checked_count, failed_count
FROM {{all_checks}}
WHERE layer = 'bronze' AND batch_id IN (SELECT batch_id FROM batch_runs UNION SELECT batch_id FROM bronze_orders)
