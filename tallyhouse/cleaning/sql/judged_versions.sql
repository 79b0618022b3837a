-- Each version in the source, once, under the strict rules.
WITH documents AS (SELECT DISTINCT * FROM order_docs)
SELECT * FROM {{judged_orders}}
