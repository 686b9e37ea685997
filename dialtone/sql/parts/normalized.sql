-- Catalog rows from the listing rows of `raw` (a CTE the statement defines first):
-- resolved source fields, split phones, parsed prices, resolved states and event times.
q AS (
  SELECT *,
         regexp_extract(coalesce(source_url, ''), '^[^?#]*\?([^#]*)', 1) AS query,
         lower(coalesce(source, '')) = 'tn_search' AS is_search,
         regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone_digits,
         coalesce(nullif(regexp_extract(coalesce(source_url, ''), '/categories/([^/]+)/', 1), ''),
                  nullif(regexp_extract(coalesce(source_url, ''), '[?&]state=([^&]+)', 1), '')) AS url_state
  FROM raw
),
p AS (
  SELECT *,
         nullif(url_decode(replace(regexp_extract(query, '(?:^|&)type=([^&]+)', 1), '+', ' ')), '') AS url_type,
         nullif(url_decode(replace(regexp_extract(query, '(?:^|&)country=([^&]+)', 1), '+', ' ')), '') AS url_country,
         nullif(url_decode(replace(regexp_extract(query, '(?:^|&)npa=([^&]+)', 1), '+', ' ')), '') AS url_npa
  FROM q
),
fields AS (
  SELECT *,
         CASE WHEN is_search THEN 'tn_search' ELSE coalesce(source, 'cat_market') END AS r_source,
         CASE WHEN is_search THEN lower(coalesce(url_type, nullif(type, ''), 'local'))
              ELSE coalesce(nullif(type, ''), 'local') END AS r_type,
         CASE WHEN is_search THEN coalesce(url_country, nullif(country, ''), 'USA')
              ELSE coalesce(nullif(country, ''), 'USA') END AS r_country,
         CASE WHEN is_search THEN coalesce(nullif(state, ''), url_state)
              ELSE coalesce(nullif(region, ''), url_state) END AS r_state
  FROM p
),
hinted AS (
  SELECT *,
         CASE WHEN is_search AND r_type = 'global'
                THEN coalesce(nullif(npa, ''),
                              CASE WHEN length(phone_digits) > 10 THEN substr(phone_digits, 1, length(phone_digits) - 10) END,
                              url_country)
              WHEN is_search THEN coalesce(url_npa, nullif(npa, ''))
              ELSE nullif(regexp_extract(coalesce(source_url, ''), '/categories/[^/]+/([0-9A-Za-z]+)', 1), '')
         END AS r_area_hint
  FROM fields
),
split AS (
  SELECT *,
         CASE WHEN length(phone_digits) = 0 THEN '' WHEN length(phone_digits) > 10
              THEN substr(phone_digits, 1, length(phone_digits) - 10) ELSE '1' END AS na_cc,
         CASE WHEN length(phone_digits) >= 10 THEN substr(phone_digits, length(phone_digits) - 9, 3) ELSE '' END AS na_area,
         CASE WHEN length(phone_digits) >= 10 THEN substr(phone_digits, length(phone_digits) - 6, 7) ELSE '' END AS na_local,
         regexp_replace(phone, '^\s+|\s+$', '', 'g') AS g_s
  FROM hinted
  WHERE phone IS NOT NULL AND phone <> ''
),
gsplit AS (
  SELECT *,
         CASE WHEN regexp_matches(g_s, '^\+?(\d{1,3})[\s-]*(.+)$') THEN regexp_extract(g_s, '^\+?(\d{1,3})[\s-]*(.+)$', 1)
              WHEN length(regexp_replace(g_s, '[^0-9]', '', 'g')) >= 4 THEN substr(regexp_replace(g_s, '[^0-9]', '', 'g'), 1, 3)
              ELSE '' END AS g_cc,
         CASE WHEN regexp_matches(g_s, '^\+?(\d{1,3})[\s-]*(.+)$')
                THEN regexp_replace(regexp_extract(g_s, '^\+?(\d{1,3})[\s-]*(.+)$', 2), '^\s+|\s+$', '', 'g')
              WHEN length(regexp_replace(g_s, '[^0-9]', '', 'g')) >= 4 THEN regexp_replace(substr(g_s, 4), '^\s+', '', 'g')
              ELSE g_s END AS g_local
  FROM split
),
priced AS (
  SELECT *,
         split_part(regexp_replace(price, '[^0-9.]', '', 'g'), '.', 1) AS p_whole,
         CASE WHEN strpos(regexp_replace(price, '[^0-9.]', '', 'g'), '.') > 0
              THEN replace(substr(regexp_replace(price, '[^0-9.]', '', 'g'),
                                  strpos(regexp_replace(price, '[^0-9.]', '', 'g'), '.') + 1), '.', '')
              ELSE '' END AS p_frac
  FROM gsplit
),
keyed AS (
  SELECT *,
         CASE WHEN is_search AND r_type = 'global' AND g_cc <> '' THEN g_cc ELSE na_cc END AS k_cc,
         CASE WHEN is_search AND r_type = 'global' AND g_local <> '' THEN g_local ELSE na_local END AS k_local,
         CASE WHEN coalesce(r_area_hint, '') <> '' THEN r_area_hint ELSE na_area END AS k_area,
         CASE WHEN price IS NULL OR length(p_whole) + length(p_frac) = 0 OR length(p_whole) > 14 THEN NULL
              ELSE CAST((CASE WHEN p_whole = '' THEN '0' ELSE p_whole END) || '.' || rpad(substr(p_frac, 1, 2), 2, '0')
                        AS DECIMAL(16, 2)) END AS k_price,
         upper(regexp_replace(coalesce(r_state, ''), '^\s+|\s+$', '', 'g')) AS code_key,
         lower(regexp_replace(regexp_replace(coalesce(r_state, ''), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key
  FROM priced
),
normalized AS (
  SELECT k.seq,
         CASE WHEN k.k_cc = '' THEN '1' ELSE k.k_cc END AS country_code,
         k.k_area AS area_code,
         k.k_local AS local_number,
         k.r_country AS country,
         coalesce(c.state_code, n.state_code, '') AS state_code,
         coalesce(c.state_name, n.state_name, '') AS state_name,
         k.price AS price_str,
         k.k_price AS price,
         k.source_url,
         k.r_source AS source,
         k.r_type AS type,
         coalesce(k.updated_at, k.crawled_at, k.created_at, k.logged_at, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS updated_at
  FROM keyed k
  LEFT JOIN state_dim c ON upper(c.state_code) = k.code_key AND k.code_key <> ''
  LEFT JOIN state_dim n ON lower(regexp_replace(n.state_name, '\s+', ' ', 'g')) = k.name_key AND k.name_key <> ''
  WHERE k.k_area <> '' AND k.k_local <> ''
)
