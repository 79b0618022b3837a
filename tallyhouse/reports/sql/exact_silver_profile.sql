SELECT batch_id, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_values
FROM silver_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (
    batch_id, silver_id, bronze_id, sold_at, quantity, price, discount, tax,
    quantity_in_stock, retailer_rating, cleaned_at))))
GROUP BY ALL
