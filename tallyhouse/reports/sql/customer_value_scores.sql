WITH activity AS (
    SELECT customer_id, (max(max(full_date)) OVER () - max(full_date))::INT AS recency_days,
        count(*) AS order_count, sum(net) AS net_amount
    FROM {{customer_purchases}}
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM activity
