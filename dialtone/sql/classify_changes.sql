-- insert, update or skip per key of the deduplicated five-day batch
WITH raw AS (SELECT * FROM number_listings WHERE crawled_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND crawled_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
-- include: normalized
, -- include: classified
SELECT area_code, local_number, action FROM classified
