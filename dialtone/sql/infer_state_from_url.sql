-- category path segment, else the state parameter, else ''
WITH t AS (SELECT DISTINCT source_url FROM number_listings WHERE source_url IS NOT NULL)
SELECT source_url,
       coalesce(nullif(regexp_extract(source_url, '/categories/([^/]+)/', 1), ''),
                nullif(regexp_extract(source_url, '[?&]state=([^&]+)', 1), ''), '') AS state
FROM t
