WITH months AS (
    SELECT date_trunc('month', full_date)::DATE AS sale_month,
        coalesce(product_category, '(unknown)') AS product_category,
        product_id, product_name, sum(quantity)::BIGINT AS units, sum(net) AS net_amount
    FROM {{priced_facts}} JOIN dim_product USING (product_key) JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT sale_month, product_category,
    row_number() OVER (PARTITION BY sale_month, product_category ORDER BY net_amount DESC, product_id)::INT AS rank_no,
    product_id, product_name, units, net_amount
FROM months
QUALIFY rank_no <= 5
