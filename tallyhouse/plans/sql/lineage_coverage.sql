SELECT coalesce(batch_id, 'none') AS batch_label, count(*) AS facts, count(silver_id) AS with_lineage,
    max(silver_id) AS max_silver_id,
    sum(quantity * price::DECIMAL(24, 2) - discount + tax)::DECIMAL(38, 2) AS net_amount
FROM fact_sales
GROUP BY 1
