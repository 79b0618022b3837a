SELECT coalesce(retailer_id, '(all)') AS retailer_id, coalesce(month, '(all)') AS month_label,
    count(*) AS order_count, count(DISTINCT customer_key) AS customers
FROM fact_sales
JOIN dim_retailer USING (retailer_key)
JOIN (SELECT date_key, strftime(full_date, '%Y-%m') AS month FROM dim_date) USING (date_key)
GROUP BY CUBE (retailer_id, month)
