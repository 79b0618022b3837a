WITH rejections AS (
    SELECT mongo_id, first(reject_reason ORDER BY bronze_id, rejected_id) AS first_reason,
        last(reject_reason ORDER BY bronze_id, rejected_id) AS last_reason, count(DISTINCT bronze_id) AS times_rejected,
        first(rejected_at ORDER BY bronze_id, rejected_id) AS first_at, max(bronze_id) AS last_id
    FROM silver_rejected
    WHERE mongo_id <> ''
    GROUP BY mongo_id
)
SELECT r.mongo_id, first_reason, last_reason, times_rejected, if(silver_id IS NULL, 'open', 'fixed') AS outcome,
    silver_id AS fix_silver_id, floor((epoch_us(cleaned_at) - epoch_us(first_at)) / 1e6)::BIGINT AS seconds_to_fix
FROM rejections r LEFT JOIN silver_orders s ON s.mongo_id = r.mongo_id AND s.bronze_id > last_id
QUALIFY row_number() OVER (PARTITION BY r.mongo_id ORDER BY bronze_id, silver_id) = 1
