-- source, type, country, raw state and area hint of every listing row
WITH raw AS (SELECT * FROM number_listings),
-- include: normalized
SELECT seq, r_source AS source, r_type AS type, r_country AS country, r_state AS state, r_area_hint AS area_hint
FROM hinted
