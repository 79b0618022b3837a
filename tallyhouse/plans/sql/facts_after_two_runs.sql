-- The comparison of two full loads, without the customers' surrogate keys.
WITH first_facts AS (
    WITH deliveries AS (FROM order_docs WHERE epoch_us(written_at) < epoch_us(TIMESTAMP '2026-09-01'))
    SELECT DISTINCT ON (order_id) * FROM {{judged_batch}} WHERE reject_reason IS NULL ORDER BY place DESC
), second_facts AS (
    WITH deliveries AS (FROM order_docs)
    SELECT DISTINCT ON (order_id) * FROM {{judged_batch}} WHERE reject_reason IS NULL ORDER BY place DESC
)
SELECT order_id, if(a.net IS NULL, 2, 1) AS first_run, if(b.net IS NULL, 1, 2) AS last_run,
    coalesce(b.customer_id, a.customer_id) AS customer_id, coalesce(b.net, a.net) AS net_amount, a.net AS net_before
FROM first_facts a FULL JOIN second_facts b USING (order_id)
