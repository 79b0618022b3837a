WITH pending AS (
    SELECT DISTINCT ON (order_id) * FROM {{pending_rows}} ORDER BY silver_id DESC
), sales AS (
    SELECT date_key, net, true AS is_before, order_id NOT IN (SELECT order_id FROM pending) AS is_after
    FROM {{priced_facts}}
    UNION ALL SELECT date_key, net, false, true FROM pending
)
SELECT date_key,
    count(*) FILTER (is_before) AS orders_before, coalesce(sum(net) FILTER (is_before), 0) AS net_before,
    count(*) FILTER (is_after) AS orders_after, coalesce(sum(net) FILTER (is_after), 0) AS net_after
FROM sales
GROUP BY date_key
