SELECT * FROM {{judged_versions}} WHERE reject_reason IS NULL
