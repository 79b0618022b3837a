-- The days to forecast, with what was sold on them and the baseline.
WITH calendar AS (
    SELECT date_key, max(full_date) OVER () AS last_day, last_day - full_date AS age FROM dim_date
), categories AS (
    SELECT product_category, last_day, list(age) AS ages,
        count(*) FILTER (age BETWEEN 28 AND 55) / 28 AS baseline_orders
    FROM fact_sales JOIN dim_product USING (product_key) JOIN calendar USING (date_key)
    WHERE product_category IS NOT NULL
    GROUP BY ALL
    HAVING max(age) >= 28
)
SELECT product_category, last_day - age::INT AS full_date, len([a FOR a IN ages IF a = age]) AS actual_orders,
    baseline_orders
FROM (SELECT *, unnest(range(28)) AS age FROM categories)
