SELECT bronze_id, batch_id, payload_hash, sha256(payload) AS actual_hash,
    if(trim(payload_hash, ' ') = '', 'blank', 'mismatch') AS problem
FROM bronze_orders
WHERE payload_hash <> sha256(payload)
