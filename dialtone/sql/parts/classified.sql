-- The sync batch: newest normalized row per key (lower seq on a tie, null seq last),
-- classified against phone_catalog as insert, update or skip.
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_code, local_number
                               ORDER BY updated_at DESC, seq ASC NULLS LAST) AS rn
  FROM normalized
),
batch AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
classified AS (
  SELECT b.*,
         CASE WHEN c.area_code IS NULL THEN 'insert'
              WHEN b.country_code IS DISTINCT FROM c.country_code
                OR b.country IS DISTINCT FROM c.country
                OR b.price_str IS DISTINCT FROM c.price_str
                OR b.price IS DISTINCT FROM c.price
                OR b.source_url IS DISTINCT FROM c.source_url
                OR b.source IS DISTINCT FROM c.source
                OR coalesce(b.state_code, '') <> coalesce(c.state_code, '')
                OR coalesce(b.state_name, '') <> coalesce(c.state_name, '')
                OR coalesce(b.type, '') <> coalesce(c.type, '') THEN 'update'
              ELSE 'skip' END AS action
  FROM batch b
  LEFT JOIN phone_catalog c ON c.area_code = b.area_code AND c.local_number = b.local_number
)
