WITH sales AS (
    SELECT DISTINCT ON (order_id) * FROM {{priced_clean_rows}} ORDER BY silver_id DESC
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sold_at, silver_id) AS place,
        place - row_number() OVER (
            PARTITION BY customer_id, customer_name, customer_phone_number, customer_email, customer_membership
            ORDER BY sold_at, silver_id) AS island
    FROM sales
)
SELECT customer_id, row_number() OVER versions AS version_no,
    customer_name, customer_phone_number, customer_email, customer_membership,
    min(sold_at) AS valid_from, lead(min(sold_at)) OVER versions AS valid_to, count(*) AS order_count
FROM islands
GROUP BY customer_id, island, customer_name, customer_phone_number, customer_email, customer_membership
WINDOW versions AS (PARTITION BY customer_id ORDER BY min(place))
