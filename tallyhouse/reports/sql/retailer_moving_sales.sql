WITH series AS (
    SELECT retailer_key, retailer_id, unnest((SELECT list(date_key) FROM dim_date)) AS date_key FROM dim_retailer
), days AS (
    SELECT retailer_id, full_date, coalesce(sum(net), 0) AS net_amount
    FROM series JOIN dim_date USING (date_key) LEFT JOIN {{priced_facts}} USING (retailer_key, date_key)
    GROUP BY ALL
)
SELECT *,
    sum(net_amount) OVER (PARTITION BY retailer_id ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING) AS net_7d,
    sum(net_amount) OVER (PARTITION BY retailer_id, year(full_date) ORDER BY full_date) AS net_ytd
FROM days
