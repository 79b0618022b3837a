WITH sales AS (
    SELECT quantity, net, coalesce(province_city, '(unknown)') AS city,
        coalesce(product_category, '(unknown)') AS category, coalesce(payment_type, '(unknown)') AS payment
    FROM {{priced_facts}}
    LEFT JOIN dim_address USING (address_key)
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_payment USING (payment_key)
)
SELECT grouping(city, category, payment)::INT AS rollup_level, coalesce(city, '(all)') AS province_city,
    coalesce(category, '(all)') AS product_category, coalesce(payment, '(all)') AS payment_type,
    count(*) AS order_count, sum(quantity)::BIGINT AS units, sum(net) AS net_amount
FROM sales
GROUP BY CUBE (city, category, payment)
HAVING count(*) > 0
