-- The counters of a new batch over the whole source, and the size of the star after it.
WITH deliveries AS (FROM order_docs), judged AS {{judged_batch}}, clean AS (
    FROM judged WHERE reject_reason IS NULL
), facts AS (
    SELECT arg_max(net, place) AS net FROM clean GROUP BY order_id
    UNION ALL SELECT net FROM {{priced_facts}} ANTI JOIN clean USING (order_id)
)
SELECT
    (SELECT count(*) FROM order_docs) AS extracted_count,
    (SELECT count(*) FROM clean) AS silver_accepted_count,
    (SELECT count(reject_reason) FROM judged) AS silver_rejected_count,
    (SELECT count(*) FROM clean) AS gold_loaded_count,
    count(*) AS fact_rows,
    (SELECT count(DISTINCT customer_id) FROM (FROM dim_customer UNION ALL BY NAME FROM clean)) AS customer_rows,
    (SELECT count(DISTINCT product_id) FROM (FROM dim_product UNION ALL BY NAME FROM clean)) AS product_rows,
    (SELECT count(DISTINCT retailer_id) FROM (FROM dim_retailer UNION ALL BY NAME FROM clean)) AS retailer_rows,
    (SELECT count(DISTINCT (street, commune_ward, province_city)) FROM (FROM dim_address UNION ALL BY NAME FROM clean))
        AS address_rows,
    (SELECT count(DISTINCT (payment_type, method_provider)) FROM (FROM dim_payment UNION ALL BY NAME FROM clean))
        AS payment_rows,
    (SELECT count(*) FROM (SELECT full_date FROM dim_date UNION SELECT sold_at::DATE FROM clean)) AS date_rows,
    coalesce(sum(net), 0) AS net_amount
FROM facts
