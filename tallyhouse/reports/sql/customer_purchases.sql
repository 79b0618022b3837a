-- The facts of known, named customers on known days.
SELECT * FROM {{priced_facts}} JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
WHERE customer_id <> 'CU-WALKIN'
