-- newest snapshot per dataset, its age in whole seconds and whether it is fresh enough to use
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY taken_at DESC, snapshot_id DESC) AS rn
  FROM lookup_snapshots
),
newest AS (
  SELECT dataset, snapshot_id, taken_at, body,
         CAST(floor(epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') / 1000000.0 - epoch_us(taken_at) / 1000000.0) AS BIGINT)
           AS age_seconds
  FROM ranked WHERE rn = 1
),
items AS (
  SELECT *,
         CASE WHEN NOT json_valid(body) THEN false
              WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) > 0
              WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.combinations')
                THEN coalesce(json_type(body, '$.combinations') = 'ARRAY' AND json_array_length(body, '$.combinations') > 0, false)
              WHEN json_type(body) = 'OBJECT'
                THEN coalesce(json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0, false)
                     OR len(list_filter(json_keys(body), lambda k: k <> 'data')) > 0
              ELSE false END AS has_items
  FROM newest
)
SELECT dataset, snapshot_id, taken_at, age_seconds,
       CASE WHEN dataset = 'region_index' THEN age_seconds < 7 * 86400
            ELSE age_seconds <= 7 * 86400 AND has_items END AS fresh
FROM items
