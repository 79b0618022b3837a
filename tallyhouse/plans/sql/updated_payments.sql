-- The payment dimension after the pending rows. The key of a new member is null here.
SELECT DISTINCT payment_key, payment_type, method_provider, payment_key IS NULL AS is_new
FROM dim_payment FULL JOIN {{pending_rows}} USING (payment_type, method_provider)
