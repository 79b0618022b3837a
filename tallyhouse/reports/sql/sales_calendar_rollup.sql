WITH periods AS (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([full_date::VARCHAR, left(full_date::VARCHAR, 7), left(full_date::VARCHAR, 4), 'all']) AS period_label
    FROM {{priced_facts}} JOIN dim_date USING (date_key)
)
SELECT grain, period_label, count(*) AS order_count, count(DISTINCT customer_key) AS customers,
    sum(quantity)::BIGINT AS units, sum(gross) AS gross_amount, sum(discount) AS discount_amount,
    sum(tax) AS tax_amount, sum(net) AS net_amount
FROM periods
GROUP BY ALL
