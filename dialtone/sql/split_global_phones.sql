-- dialling code and local part of international numbers, letters kept
WITH t AS (
  SELECT DISTINCT phone FROM number_listings WHERE phone IS NOT NULL AND lower(type) = 'global'
),
s AS (SELECT phone, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS s FROM t),
d AS (SELECT phone, s, regexp_replace(s, '[^0-9]', '', 'g') AS d,
             regexp_matches(s, '^\+?(\d{1,3})[\s-]*(.+)$') AS m FROM s)
SELECT phone,
       CASE WHEN m THEN regexp_extract(s, '^\+?(\d{1,3})[\s-]*(.+)$', 1)
            WHEN length(d) >= 4 THEN substr(d, 1, 3) ELSE '' END AS country_code,
       CASE WHEN m THEN regexp_replace(regexp_extract(s, '^\+?(\d{1,3})[\s-]*(.+)$', 2), '^\s+|\s+$', '', 'g')
            WHEN length(d) >= 4 THEN regexp_replace(substr(s, 4), '^\s+', '', 'g') ELSE s END AS local_part
FROM d
