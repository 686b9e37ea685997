-- rows with ten phone digits and an unreserved dollar price
WITH t AS (
  SELECT seq, regexp_replace(phone, '[^0-9]', '', 'g') AS d,
         regexp_replace(coalesce(price, ''), '^\s+|\s+$', '', 'g') AS p
  FROM number_listings
)
SELECT seq, '(' || substr(d, 1, 3) || ') ' || substr(d, 4, 3) || '-' || substr(d, 7, 4) AS phone, p AS price
FROM t
WHERE length(d) = 10 AND p <> ''
  AND regexp_matches(p, '\$\s?\d{1,3}(?:,\d{3})*(?:\.\d{2})?')
  AND strpos(lower(p), 'contact us') = 0 AND strpos(lower(p), 'reserved') = 0 AND strpos(lower(p), 'sold') = 0
