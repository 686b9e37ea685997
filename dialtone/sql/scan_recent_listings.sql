-- listing rows crawled in [as_of - 5 days, as_of)
SELECT * FROM number_listings
WHERE crawled_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND crawled_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
