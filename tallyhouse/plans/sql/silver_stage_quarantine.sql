SELECT bronze_id, batch_id, mongo_id, order_id, reject_reason
FROM {{judged_landed_rows}}
WHERE reject_reason IS NOT NULL
