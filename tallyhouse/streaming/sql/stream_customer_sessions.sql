WITH events AS (
    SELECT DISTINCT customer_id, order_id, sold_at FROM {{accepted_versions}}
), pauses AS (
    SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at) + INTERVAL 30 MINUTES AS opens
    FROM events
), sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY sold_at) AS session_no FROM pauses
)
SELECT customer_id, min(sold_at) AS session_start, max(sold_at) AS session_end, count(*) AS event_count
FROM sessions
GROUP BY customer_id, session_no
