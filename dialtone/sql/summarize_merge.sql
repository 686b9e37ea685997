-- what one sync reads, keeps and would insert, update or skip
WITH raw AS (SELECT * FROM number_listings WHERE crawled_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND crawled_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
-- include: normalized
, -- include: classified
SELECT (SELECT count(*) FROM raw)::BIGINT AS rows_read,
       (SELECT count(*) FROM normalized)::BIGINT AS rows_valid,
       (SELECT count(*) FROM batch)::BIGINT AS rows_deduplicated,
       (SELECT count_if(action = 'insert') FROM classified)::BIGINT AS inserted,
       (SELECT count_if(action = 'update') FROM classified)::BIGINT AS updated,
       (SELECT count_if(action = 'skip') FROM classified)::BIGINT AS skipped
