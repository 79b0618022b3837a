WITH texts AS (
    UNPIVOT silver_orders
    ON order_id, customer_id, customer_name, product_id, product_name, retailer_id, retailer_name,
        street, commune_ward, province_city, payment_type, method_provider
), numbers AS (
    UNPIVOT silver_orders ON price, discount, tax, quantity_in_stock, retailer_rating
), faults AS (
    SELECT silver_id, 'blank:' || name AS fault FROM texts WHERE trim(value, ' ') = ''
    UNION ALL SELECT silver_id, 'negative:' || name FROM numbers WHERE value < 0
    UNION ALL SELECT silver_id, 'quantity_not_positive' FROM silver_orders WHERE quantity <= 0
    UNION ALL SELECT silver_id, 'discount_above_gross' FROM {{priced_clean_rows}} WHERE discount > gross
    UNION ALL SELECT silver_id, 'rating_above_5' FROM silver_orders WHERE retailer_rating > 5
)
SELECT silver_id, fault, batch_id, order_id FROM faults JOIN silver_orders USING (silver_id)
