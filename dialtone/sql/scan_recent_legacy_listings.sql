-- legacy rows created in [as_of - 5 days, as_of)
SELECT * FROM legacy_numbers
WHERE created_at >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
