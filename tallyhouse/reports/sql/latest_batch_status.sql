SELECT batch_id, status, extracted_count, silver_accepted_count, silver_rejected_count, gold_loaded_count,
    epoch_us(finished_at) - epoch_us(started_at) AS elapsed_micros
FROM batch_runs
QUALIFY row_number() OVER (ORDER BY started_at DESC, batch_id DESC) = 1
