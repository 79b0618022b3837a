WITH revenue AS (
    SELECT product_id, coalesce(sum(gross) FILTER (quantity > 0 AND price > 0), 0) AS gross_amount
    FROM dim_product LEFT JOIN {{priced_facts}} USING (product_key)
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER ranking AS rank_no, sum(gross_amount) OVER ranking AS running_gross,
        sum(gross_amount) OVER () AS overall
    FROM revenue
    WINDOW ranking AS (ORDER BY gross_amount DESC, product_id)
)
SELECT * EXCLUDE (overall),
    CASE WHEN (running_gross - gross_amount) * 100 < overall * 80 THEN 'A'
         WHEN (running_gross - gross_amount) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
