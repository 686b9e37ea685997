-- listing rows and legacy rows in one layout
SELECT 'listing' AS feed, seq, phone, price, source_url, source, type, npa, country, state, region, page,
       crawled_at, created_at, updated_at, logged_at
FROM number_listings
UNION ALL
SELECT 'legacy', NULL, number, price, source_url, 'tn_search', 'local', npa, NULL, state, NULL, page,
       NULL, created_at, updated_at, NULL
FROM legacy_numbers
