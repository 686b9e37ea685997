-- category store: per phone, the first row of the final run of equal prices (seq order)
WITH o AS (
  SELECT DISTINCT seq, phone, price, source_url, crawled_at FROM number_listings
  WHERE source = 'cat_market' AND coalesce(phone, '') <> ''
),
c AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR (lag(price) OVER w IS DISTINCT FROM price) THEN 1 ELSE 0 END AS starts
  FROM o WINDOW w AS (PARTITION BY phone ORDER BY seq)
),
r AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY seq DESC) AS rn FROM c WHERE starts = 1)
SELECT phone, price, source_url, crawled_at, seq FROM r WHERE rn = 1
