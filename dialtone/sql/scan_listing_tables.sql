-- recent rows of both listing tables: listings by crawled_at, legacy rows by created_at (their first time column)
SELECT 'number_listings' AS table_name, seq, phone, NULL::VARCHAR AS number, price, source_url, source, type, npa,
       country, state, region, page, crawled_at, created_at, updated_at, logged_at
FROM number_listings
WHERE crawled_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND crawled_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
UNION ALL
SELECT 'legacy_numbers', NULL, NULL, number, price, source_url, NULL, NULL, npa, NULL, state, NULL, page, NULL,
       created_at, updated_at, NULL
FROM legacy_numbers
WHERE created_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
