SELECT fact_sales.order_id, silver_id, bronze_id, bronze_orders.mongo_id, payload
FROM fact_sales JOIN silver_orders USING (silver_id) JOIN bronze_orders USING (bronze_id)
WHERE fact_sales.order_id = 'ORD-1001'
