-- The retailer dimension after the pending rows. The key of a new member is null here.
WITH newest AS (
    SELECT DISTINCT ON (retailer_id) retailer_id, retailer_name, retailer_phone_number AS phone_number,
        retailer_email AS email, retailer_rating AS rating
    FROM {{pending_rows}}
    ORDER BY silver_id DESC
), changed AS (
    FROM newest EXCEPT SELECT * EXCLUDE (retailer_key) FROM dim_retailer
)
SELECT retailer_key, changed.*, if(retailer_key IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN dim_retailer USING (retailer_id)
UNION ALL
SELECT *, 'unchanged' FROM dim_retailer ANTI JOIN changed USING (retailer_id)
