-- digits and the first dot kept, cut (not rounded) to cents; empty, lone dot or > 14 integer digits is null
WITH t AS (SELECT DISTINCT price AS price_text FROM number_listings WHERE price IS NOT NULL),
k AS (SELECT price_text, regexp_replace(price_text, '[^0-9.]', '', 'g') AS kept FROM t),
p AS (
  SELECT price_text, split_part(kept, '.', 1) AS whole,
         CASE WHEN strpos(kept, '.') > 0 THEN replace(substr(kept, strpos(kept, '.') + 1), '.', '') ELSE '' END AS frac
  FROM k
)
SELECT price_text,
       CASE WHEN length(whole) + length(frac) = 0 OR length(whole) > 14 THEN NULL
            ELSE CAST((CASE WHEN whole = '' THEN '0' ELSE whole END) || '.' || rpad(substr(frac, 1, 2), 2, '0') AS DECIMAL(16, 2))
       END AS price
FROM p
