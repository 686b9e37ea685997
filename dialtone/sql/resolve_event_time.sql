-- first timestamp among updated_at, crawled_at, created_at, logged_at, else as_of
SELECT seq, coalesce(updated_at, crawled_at, created_at, logged_at, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS event_time
FROM number_listings
