WITH counts AS (
    SELECT 'bronze_orders' AS table_name, count(*) AS checked_count, MAP {
        'unique mongo_id': count(*) - count(DISTINCT (batch_id, mongo_id)),
        'reference batch_id': count_if(batch_id NOT IN (SELECT batch_id FROM batch_runs))} AS failed
    FROM bronze_orders
    UNION ALL SELECT 'silver_orders', count(*), MAP {
        'unique bronze_id': count(*) - count(DISTINCT bronze_id),
        'reference batch_id': count_if(batch_id NOT IN (SELECT batch_id FROM batch_runs)),
        'reference bronze_id': count_if(bronze_id NOT IN (SELECT bronze_id FROM bronze_orders)),
        'check quantity': count_if(quantity <= 0), 'check price': count_if(price < 0),
        'check discount': count_if(discount < 0), 'check tax': count_if(tax < 0)}
    FROM silver_orders
    UNION ALL SELECT 'silver_rejected', count(*), MAP {
        'unique bronze_id': count(*) - count(DISTINCT bronze_id),
        'reference batch_id': count_if(batch_id NOT IN (SELECT batch_id FROM batch_runs)),
        'reference bronze_id': count_if(bronze_id NOT IN (SELECT bronze_id FROM bronze_orders))}
    FROM silver_rejected
    UNION ALL SELECT 'fact_sales', count(*), MAP {
        'reference batch_id': count(batch_id) FILTER (batch_id NOT IN (SELECT batch_id FROM batch_runs)),
        'reference silver_id': count(silver_id) FILTER (silver_id NOT IN (SELECT silver_id FROM silver_orders)),
        'reference customer_key': count_if(customer_key NOT IN (SELECT customer_key FROM dim_customer)),
        'reference product_key': count_if(product_key NOT IN (SELECT product_key FROM dim_product)),
        'reference retailer_key': count_if(retailer_key NOT IN (SELECT retailer_key FROM dim_retailer)),
        'reference date_key': count_if(date_key NOT IN (SELECT date_key FROM dim_date)),
        'reference address_key': count_if(address_key NOT IN (SELECT address_key FROM dim_address)),
        'reference payment_key': count_if(payment_key NOT IN (SELECT payment_key FROM dim_payment)),
        'check quantity': count_if(quantity <= 0), 'check price': count_if(price < 0),
        'check discount': count_if(discount < 0), 'check tax': count_if(tax < 0)}
    FROM fact_sales
    UNION ALL SELECT 'batch_runs', count(*), MAP {
        'check status': count_if(status NOT IN ('running', 'failed', 'success'))}
    FROM batch_runs
)
SELECT table_name, split_part(entry.key, ' ', 1) AS kind, split_part(entry.key, ' ', 2) AS column_name,
    checked_count, coalesce(entry.value, 0)::BIGINT AS failed_count
FROM (SELECT *, unnest(map_entries(failed)) AS entry FROM counts)
