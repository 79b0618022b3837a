-- What each named customer has bought; `known` purchases are those that recommendations may learn from.
SELECT DISTINCT customer_id, product_id, coalesce('#' || product_category, '') AS category,
    full_date <= (SELECT max(full_date) - 60 FROM dim_date) AS known
FROM {{customer_purchases}} JOIN dim_product USING (product_key)
