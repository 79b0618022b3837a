SELECT batch_id, check_name, status, checked_count, failed_count,
    json_extract_string(details, '$.*')[2]::DECIMAL(38, 2) AS silver_amount,
    json_extract_string(details, '$.*')[1]::DECIMAL(38, 2) AS gold_amount
FROM {{all_checks}}
WHERE layer = 'reconciliation' AND batch_id IN (
    SELECT batch_id FROM batch_runs UNION SELECT batch_id FROM silver_orders UNION SELECT batch_id FROM fact_sales)
