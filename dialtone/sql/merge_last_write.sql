-- local search store: the greatest seq per phone wins
WITH o AS (
  SELECT * FROM number_listings
  WHERE lower(source) = 'tn_search' AND strpos(source_url, 'type=local') > 0 AND coalesce(phone, '') <> ''
),
r AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY seq DESC) AS rn FROM o)
SELECT phone, price, source_url, source, crawled_at, seq FROM r WHERE rn = 1
