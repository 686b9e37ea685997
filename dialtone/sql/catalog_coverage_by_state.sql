-- per state, source and type of the next catalog: numbers, how many were updated in the five days before as_of, and that share
WITH raw AS (SELECT * FROM number_listings WHERE crawled_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND crawled_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
-- include: normalized
, -- include: classified
, -- include: merged
SELECT state_code, source, type, count(*)::BIGINT AS numbers,
       count_if(updated_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND updated_at < TIMESTAMPTZ '2027-01-01 00:00:00+00')::BIGINT
         AS refreshed,
       round(count_if(updated_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND updated_at < TIMESTAMPTZ '2027-01-01 00:00:00+00')
             / count(*), 6) AS refreshed_share
FROM merged
GROUP BY state_code, source, type
