WITH batches AS (
    SELECT batch_id, row_number() OVER (ORDER BY started_at, batch_id) AS turn
    FROM batch_runs
    WHERE silver_completed_at IS NOT NULL
), states AS (
    SELECT DISTINCT ON (later.batch_id, order_id) later.batch_id, sold_at, net
    FROM {{priced_clean_rows}} JOIN batches own USING (batch_id) JOIN batches later ON later.turn >= own.turn
    ORDER BY own.turn DESC, silver_id DESC
)
SELECT batch_id, date_trunc('month', sold_at)::DATE AS sale_month, count(*) AS order_count, sum(net) AS net_amount
FROM states
GROUP BY ALL
