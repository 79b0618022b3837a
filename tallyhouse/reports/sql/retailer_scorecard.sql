WITH months AS (
    SELECT retailer_id, date_trunc('month', full_date)::DATE AS sale_month, count(*) AS order_count,
        count(DISTINCT customer_key) AS customers, sum(net) AS net_amount,
        sum(discount)::DOUBLE / nullif(sum(gross), 0)::DOUBLE AS discount_rate
    FROM {{priced_facts}} JOIN dim_retailer USING (retailer_key) JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT m.*, m.net_amount - earlier.net_amount AS net_change,
    rank() OVER (PARTITION BY m.sale_month ORDER BY m.net_amount DESC)::INT AS month_rank
FROM months m
LEFT JOIN months earlier ON earlier.retailer_id = m.retailer_id AND earlier.sale_month = m.sale_month - INTERVAL 1 MONTH
