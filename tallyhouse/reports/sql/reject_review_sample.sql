SELECT reject_reason,
    row_number() OVER (PARTITION BY reject_reason ORDER BY sha256(bronze_id::VARCHAR))::INT AS sample_no,
    bronze_id, count(*) OVER (PARTITION BY reject_reason) AS candidates, payload
FROM (SELECT DISTINCT reject_reason, bronze_id FROM silver_rejected) JOIN bronze_orders USING (bronze_id)
QUALIFY sample_no <= 20
