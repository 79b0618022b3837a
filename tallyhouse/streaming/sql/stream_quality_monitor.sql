WITH windowed AS (
    SELECT reject_reason,
        time_bucket(INTERVAL 6 HOURS, make_timestamp(epoch_us(written_at))) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start
    FROM {{judged_versions}}
)
SELECT window_start, count(*) AS documents, count(reject_reason) AS rejected,
    count(*) FILTER (reject_reason IN ('missing order_id', 'payload must be a JSON object')) AS missing_order_ids,
    CASE WHEN missing_order_ids > 0 THEN 'error' WHEN rejected > 0 THEN 'warning' ELSE 'ok' END AS alert_level
FROM windowed
GROUP BY window_start
