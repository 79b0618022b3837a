-- The customer dimension after the pending rows. The key of a new member is null here.
WITH newest AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, customer_phone_number AS phone_number,
        customer_email AS email, customer_membership AS membership
    FROM {{pending_rows}}
    ORDER BY silver_id DESC
), changed AS (
    FROM newest EXCEPT SELECT * EXCLUDE (customer_key) FROM dim_customer
)
SELECT customer_key, changed.*, if(customer_key IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN dim_customer USING (customer_id)
UNION ALL
SELECT *, 'unchanged' FROM dim_customer ANTI JOIN changed USING (customer_id)
