-- state and npa read from the URL text
WITH t AS (
  SELECT snap_id, regexp_extract(coalesce(url, ''), 'state=([^&#]*)', 1) AS state,
         regexp_extract(coalesce(url, ''), 'npa=([^&#]*)', 1) AS npa
  FROM page_snapshots
)
SELECT snap_id, state, npa FROM t WHERE state <> '' AND npa <> ''
