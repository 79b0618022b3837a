-- The dead letters of the direct load, without the job's own columns.
SELECT doc_seq, if(failed_field IS NULL, 'load', 'transform') AS stage, failed_field,
    coalesce(payload, '') AS record_data
FROM {{repaired_orders}}
WHERE NOT loadable
