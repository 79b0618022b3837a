WITH RECURSIVE contacts AS (
    SELECT customer_key, regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact
    FROM dim_customer
    WHERE len(contact) >= 7 AND contact <> repeat(contact[1], len(contact))
    UNION ALL
    SELECT customer_key, regexp_replace(lower(email), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
    FROM dim_customer
    WHERE contains(email, '@')
), reachable(customer_key, other) AS (
    SELECT customer_key, customer_key FROM dim_customer
    UNION
    SELECT r.customer_key, b.customer_key
    FROM reachable r JOIN contacts a ON a.customer_key = r.other JOIN contacts b USING (contact)
)
SELECT customer_key, customer_id, min(other) AS cluster_key, count(*) AS cluster_size
FROM dim_customer JOIN reachable USING (customer_key)
GROUP BY ALL
