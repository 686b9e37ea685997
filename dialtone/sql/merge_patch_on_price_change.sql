-- toll-free and global store: the feed's columns of the last row that changed the price (seq order)
WITH o AS (
  SELECT DISTINCT seq, phone, price, source_url, type, npa, country, page, crawled_at FROM number_listings
  WHERE lower(source) = 'tn_search' AND lower(type) IN ('tollfree', 'global') AND coalesce(phone, '') <> ''
),
c AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR (lag(price) OVER w IS DISTINCT FROM price) THEN 1 ELSE 0 END AS starts
  FROM o WINDOW w AS (PARTITION BY phone ORDER BY seq)
),
r AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY seq DESC) AS rn FROM c WHERE starts = 1)
SELECT phone, price, source_url, type, npa, country, page, crawled_at, seq FROM r WHERE rn = 1
