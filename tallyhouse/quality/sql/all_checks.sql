-- The fifteen checks of every batch that any table mentions.
WITH batches AS (
    SELECT batch_id FROM batch_runs UNION SELECT batch_id FROM bronze_orders UNION SELECT batch_id FROM silver_orders
    UNION SELECT batch_id FROM silver_rejected UNION SELECT batch_id FROM fact_sales WHERE batch_id IS NOT NULL
), landed AS (
    SELECT batch_id, count(*) AS b, count(DISTINCT mongo_id) AS b_ids,
        count(*) FILTER (coalesce(trim(if(json_valid(payload), payload ->> '$.order_id', NULL), ' '), '') = '')
            AS b_no_order,
        count(*) FILTER (trim(payload_hash, ' ') = '') AS b_no_hash
    FROM bronze_orders GROUP BY 1
), clean AS (
    SELECT batch_id, count(*) AS c, count(DISTINCT order_id) AS c_ids, sum(gross) AS c_gross, sum(net) AS c_net
    FROM {{priced_clean_rows}} GROUP BY 1
), faulty AS (
    SELECT batch_id, count(DISTINCT silver_id) FILTER (fault LIKE 'blank:%') AS c_blank,
        count(DISTINCT silver_id) FILTER (fault NOT LIKE 'blank:%') AS c_range
    FROM {{dq_invalid_silver_rows}} GROUP BY 1
), unloaded AS (
    SELECT batch_id, count(*) AS c_no_fact
    FROM silver_orders ANTI JOIN fact_sales USING (silver_id, batch_id) GROUP BY 1
), figures AS (
    SELECT batch_id, coalesce(COLUMNS(* EXCLUDE (batch_id)), 0)
    FROM (
        FROM batches
        NATURAL LEFT JOIN (SELECT batch_id, extracted_count, silver_accepted_count, gold_loaded_count FROM batch_runs)
        NATURAL LEFT JOIN landed NATURAL LEFT JOIN clean NATURAL LEFT JOIN faulty NATURAL LEFT JOIN unloaded
        NATURAL LEFT JOIN (SELECT batch_id, count(*) AS r FROM silver_rejected GROUP BY 1)
        NATURAL LEFT JOIN (SELECT batch_id, count(*) AS f_orphans FROM {{dq_orphan_facts}} GROUP BY 1)
        NATURAL LEFT JOIN (
            SELECT batch_id, count(*) AS f, count(silver_id) AS f_traced, sum(gross) AS f_gross, sum(net) AS f_net
            FROM {{priced_facts}} GROUP BY 1))
), results(batch_id, layer, check_name, checked_count, failed_count, details) AS (
    FROM figures SELECT batch_id, 'bronze', 'bronze_count_matches_batch_audit', extracted_count, abs(b - extracted_count),
        printf('{"batch_extracted_count": %d, "bronze_rows": %d}', extracted_count, b)
    UNION ALL FROM figures SELECT batch_id, 'bronze', 'mongo_id_unique_within_batch', b, b - b_ids, '{}'
    UNION ALL FROM figures SELECT batch_id, 'bronze', 'source_order_id_present', b, b_no_order, '{}'
    UNION ALL FROM figures SELECT batch_id, 'bronze', 'payload_hash_present', b, b_no_hash, '{}'
    UNION ALL FROM figures SELECT batch_id, 'silver', 'bronze_rows_accounted_in_silver', b, abs(b - c - r),
        printf('{"bronze_rows": %d, "silver_clean_rows": %d, "silver_rejected_rows": %d}', b, c, r)
    UNION ALL FROM figures SELECT batch_id, 'silver', 'order_id_unique_within_batch', c, c - c_ids, '{}'
    UNION ALL FROM figures SELECT batch_id, 'silver', 'required_fields_not_null', c, c_blank, '{}'
    UNION ALL FROM figures SELECT batch_id, 'silver', 'numeric_ranges_valid', c, c_range, '{}'
    UNION ALL FROM figures SELECT batch_id, 'silver', 'rejected_rows_review', b, r,
        printf('{"silver_rejected_rows": %d}', r)
    UNION ALL FROM figures SELECT batch_id, 'gold', 'gold_count_matches_batch_audit',
        gold_loaded_count, abs(f - gold_loaded_count),
        printf('{"batch_gold_loaded_count": %d, "gold_fact_rows": %d}', gold_loaded_count, f)
    UNION ALL FROM figures SELECT batch_id, 'gold', 'fact_rows_have_silver_lineage', f, f - f_traced, '{}'
    UNION ALL FROM figures SELECT batch_id, 'gold', 'every_silver_row_loaded_to_fact',
        silver_accepted_count, c_no_fact, '{}'
    UNION ALL FROM figures SELECT batch_id, 'gold', 'fact_dimension_references_valid', f, f_orphans, '{}'
    UNION ALL FROM figures SELECT batch_id, 'reconciliation', 'silver_gold_gross_amount_match',
        1, if(c_gross = f_gross, 0, 1),
        printf('{"gold_gross_amount": "%s", "silver_gross_amount": "%s"}', f_gross::VARCHAR, c_gross::VARCHAR)
    UNION ALL FROM figures SELECT batch_id, 'reconciliation', 'silver_gold_net_amount_match',
        1, if(c_net = f_net, 0, 1),
        printf('{"gold_net_amount": "%s", "silver_net_amount": "%s"}', f_net::VARCHAR, c_net::VARCHAR)
)
SELECT *, if(failed_count = 0, 'passed', 'failed') AS status,
    if(check_name = 'rejected_rows_review', 'warning', 'error') AS severity
FROM results
