SELECT coalesce(reject_reason, 'accepted') AS strict_verdict,
    if(failed_field IS NULL, 'passed', 'failed') AS lenient_verdict,
    count(*) AS documents,
    sum(quantity * price::DECIMAL(24, 2) - discount + tax) FILTER (failed_field IS NULL) AS lenient_net
FROM {{validate_order_documents}} JOIN {{repaired_orders}} USING (doc_seq)
GROUP BY ALL
