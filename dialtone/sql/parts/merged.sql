-- The next catalog: classified batch upserted into phone_catalog by key, updates applied, nothing deleted.
merged AS (
  SELECT CASE WHEN b.action = 'insert' THEN NULL ELSE c.catalog_id END AS catalog_id,
         CASE WHEN b.action IN ('insert', 'update') THEN b.country_code ELSE c.country_code END AS country_code,
         coalesce(c.area_code, b.area_code) AS area_code,
         coalesce(c.local_number, b.local_number) AS local_number,
         CASE WHEN b.action IN ('insert', 'update') THEN b.country ELSE c.country END AS country,
         CASE WHEN b.action IN ('insert', 'update') THEN b.state_code ELSE c.state_code END AS state_code,
         CASE WHEN b.action IN ('insert', 'update') THEN b.state_name ELSE c.state_name END AS state_name,
         CASE WHEN b.action IN ('insert', 'update') THEN b.price_str ELSE c.price_str END AS price_str,
         CASE WHEN b.action IN ('insert', 'update') THEN b.price ELSE c.price END AS price,
         CASE WHEN b.action IN ('insert', 'update') THEN b.source_url ELSE c.source_url END AS source_url,
         CASE WHEN b.action IN ('insert', 'update') THEN b.source ELSE c.source END AS source,
         CASE WHEN b.action IN ('insert', 'update') THEN b.type ELSE c.type END AS type,
         CASE WHEN b.action IN ('insert', 'update') THEN b.updated_at ELSE c.updated_at END AS updated_at,
         CASE WHEN b.action = 'insert' THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE c.created_at END AS created_at
  FROM phone_catalog c
  FULL OUTER JOIN classified b ON c.area_code = b.area_code AND c.local_number = b.local_number
)
