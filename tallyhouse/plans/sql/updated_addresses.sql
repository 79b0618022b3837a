-- The address dimension after the pending rows. The key of a new member is null here.
SELECT DISTINCT address_key, street, commune_ward, province_city, address_key IS NULL AS is_new
FROM dim_address FULL JOIN {{pending_rows}} USING (street, commune_ward, province_city)
