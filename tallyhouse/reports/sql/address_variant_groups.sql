SELECT address_key, min(address_key) OVER place AS main_key, count(*) OVER place AS group_size,
    (SELECT count(*) FROM fact_sales f WHERE f.address_key = a.address_key) AS facts
FROM (
    SELECT address_key, list_transform([street, commune_ward, province_city],
        lambda part: trim(regexp_replace(lower(part), '[\s\pZ\v\x85]+', ' ', 'g'))) AS spelling
    FROM dim_address) a
WINDOW place AS (PARTITION BY spelling)
QUALIFY group_size > 1
