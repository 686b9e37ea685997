-- catalog rows whose key occurs in the normalized five-day window
WITH raw AS (SELECT * FROM number_listings WHERE crawled_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND crawled_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
-- include: normalized
SELECT * FROM phone_catalog c
WHERE EXISTS (SELECT 1 FROM normalized n WHERE n.area_code = c.area_code AND n.local_number = c.local_number)
