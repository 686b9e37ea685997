-- catalog rows whose key no valid listing of the five-day window carries, with their age in whole days
WITH raw AS (SELECT * FROM number_listings WHERE crawled_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND crawled_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
-- include: normalized
SELECT c.catalog_id, c.area_code, c.local_number, c.source, c.updated_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(c.updated_at)) / 86400000000.0) AS BIGINT) AS age_days
FROM phone_catalog c
WHERE NOT EXISTS (SELECT 1 FROM normalized n WHERE n.area_code = c.area_code AND n.local_number = c.local_number)
