WITH medians AS (
    SELECT product_key, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM fact_sales
    GROUP BY product_key
    HAVING count(*) >= 5
)
SELECT order_id, product_key, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM fact_sales JOIN medians USING (product_key)
WHERE median_price > 0 AND (price > 3 * median_price OR 3 * price < median_price)
