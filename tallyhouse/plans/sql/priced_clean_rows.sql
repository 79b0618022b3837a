SELECT * REPLACE (make_timestamp(epoch_us(sold_at)) AS sold_at),
    (quantity * price::DECIMAL(24, 2))::DECIMAL(38, 2) AS gross, gross - discount + tax AS net
FROM silver_orders
