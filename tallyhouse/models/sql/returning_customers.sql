-- The customers known sixty days before the calendar ends, and whether they bought after that.
SELECT customer_id, count(*) FILTER (NOT is_later) AS past_orders, bool_or(is_later) AS bought_again
FROM (SELECT *, full_date > (SELECT max(full_date) - 60 FROM dim_date) AS is_later FROM {{customer_purchases}})
GROUP BY customer_id
HAVING past_orders > 0
