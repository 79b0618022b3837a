-- All net amounts of each product category, in ascending order.
SELECT coalesce(product_category, '(unknown)') AS category, list(net ORDER BY net) AS amounts
FROM {{priced_facts}} LEFT JOIN dim_product USING (product_key)
GROUP BY 1
