-- runs of equal price per phone in seq order (exact repeats counted once)
WITH obs AS (
  SELECT DISTINCT ON (seq) seq, phone, price, crawled_at
  FROM number_listings WHERE phone IS NOT NULL AND phone <> ''
),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w THEN 1 ELSE 0 END AS starts
  FROM obs WINDOW w AS (PARTITION BY phone ORDER BY seq)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY phone ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM flagged
)
SELECT phone, arg_max_null(price, seq) AS price, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min_null(crawled_at, seq) AS first_crawled_at, arg_max_null(crawled_at, seq) AS last_crawled_at,
       count(*)::BIGINT AS observations
FROM numbered
GROUP BY phone, run
