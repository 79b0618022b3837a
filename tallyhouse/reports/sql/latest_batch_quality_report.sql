SELECT row_number() OVER (ORDER BY layer, check_name)::INT AS line_no, *
FROM {{quality_stage_run}}
WHERE batch_id = (SELECT arg_max(batch_id, (started_at, batch_id)) FROM batch_runs WHERE gold_completed_at IS NOT NULL)
