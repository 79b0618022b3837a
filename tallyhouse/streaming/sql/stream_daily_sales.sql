SELECT retailer_id, sold_at::DATE AS sale_date, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    sum(net + discount - tax) AS gross_amount, sum(net) AS net_amount
FROM (SELECT DISTINCT ON (order_id) * FROM {{accepted_versions}} ORDER BY doc_seq DESC)
GROUP BY ALL
