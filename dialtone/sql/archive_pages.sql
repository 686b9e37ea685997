-- newest fetch per (source, url) with the first creation time
WITH u AS (SELECT * FROM page_snapshots WHERE coalesce(url, '') <> '' AND coalesce(html, '') <> ''),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source, url ORDER BY fetched_at DESC, snap_id DESC) AS rn,
         min(created_at) OVER (PARTITION BY source, url) AS first_created
  FROM u
)
SELECT source, url, html, page_no, meta, fetched_at, first_created AS created_at, fetched_at AS updated_at
FROM r WHERE rn = 1
