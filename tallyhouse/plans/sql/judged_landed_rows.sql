-- The landed rows of the batches that await cleaning, under the strict rules.
WITH documents AS (
    SELECT * FROM bronze_orders
    WHERE batch_id IN (SELECT batch_id FROM batch_runs WHERE silver_completed_at IS NULL)
)
SELECT * FROM {{judged_orders}}
