SELECT doc_seq, if(reject_reason IS NULL, 'clean', 'rejected') AS route, reject_reason, order_id,
    if(reject_reason IS NULL, sold_at, NULL) AS sold_at, if(reject_reason IS NULL, net, NULL) AS net_amount
FROM {{judged_versions}}
