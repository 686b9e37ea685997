-- per catalog row: accepted, or the first column longer than the relational table allows
SELECT catalog_id,
       reject_column IS NULL AS accepted,
       reject_column
FROM (
  SELECT catalog_id,
         CASE WHEN length(country_code) > 8 THEN 'country_code'
              WHEN length(area_code) > 32 THEN 'area_code'
              WHEN length(type) > 32 THEN 'type'
              WHEN length(price_str) > 50 THEN 'price_str'
              WHEN length(source) > 50 THEN 'source'
              WHEN length(country) > 64 THEN 'country'
              WHEN length(state_code) > 128 THEN 'state_code'
              WHEN length(state_name) > 128 THEN 'state_name'
         END AS reject_column
  FROM phone_catalog
)
