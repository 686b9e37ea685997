-- keys whose catalog price one sync changes: old and new price text and amount
WITH raw AS (SELECT * FROM number_listings WHERE crawled_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND crawled_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
-- include: normalized
, -- include: classified
SELECT b.area_code, b.local_number, c.price_str AS old_price_str, b.price_str AS new_price_str,
       c.price AS old_price, b.price AS new_price, b.updated_at AS observed_at
FROM classified b
JOIN phone_catalog c ON c.area_code = b.area_code AND c.local_number = b.local_number
WHERE b.action = 'update' AND (b.price_str IS DISTINCT FROM c.price_str OR b.price IS DISTINCT FROM c.price)
