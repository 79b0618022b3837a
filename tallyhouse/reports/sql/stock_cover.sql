WITH products AS (
    SELECT product_id, quantity_in_stock,
        coalesce(sum(quantity) FILTER (full_date > (SELECT max(full_date) - 28 FROM dim_date)), 0)::BIGINT AS units_28d,
        max(full_date) AS last_sold
    FROM dim_product LEFT JOIN (FROM fact_sales JOIN dim_date USING (date_key)) USING (product_key)
    GROUP BY product_id, quantity_in_stock
)
SELECT *,
    if(quantity_in_stock IS NOT NULL AND units_28d > 0, 28 * greatest(quantity_in_stock, 0)::DOUBLE / units_28d, NULL)
        AS days_of_cover
FROM products
