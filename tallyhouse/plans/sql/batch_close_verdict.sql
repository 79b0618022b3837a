WITH tallies AS (
    SELECT batch_id, count(*) FILTER (failed_count = 0) AS checks_passed,
        count(*) FILTER (failed_count > 0 AND severity = 'error') AS errors_failed,
        count(*) FILTER (failed_count > 0 AND severity = 'warning') AS warnings_failed
    FROM {{quality_stage_run}} JOIN batch_runs USING (batch_id)
    WHERE finished_at IS NULL
    GROUP BY batch_id
)
SELECT *, if(errors_failed = 0, 'success', 'failed') AS status,
    if(errors_failed = 0, NULL, 'Data quality checks failed for batch ' || batch_id) AS error_message
FROM tallies
