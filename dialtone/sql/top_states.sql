-- ten states with most listings; ties by first creation time, then name
WITH c AS (
  SELECT CASE WHEN coalesce(state, '') = '' THEN 'Unknown' ELSE state END AS state,
         count(*) AS listings, min(created_at) AS first_seen
  FROM legacy_numbers GROUP BY 1
),
r AS (
  SELECT state, listings, row_number() OVER (ORDER BY listings DESC, first_seen, state) AS rank,
         count(*) OVER () AS n_states
  FROM c
)
SELECT CAST(rank AS INTEGER) AS rank, state, CAST(listings AS BIGINT) AS listings,
       CAST(greatest(n_states - 10, 0) AS BIGINT) AS remaining_states
FROM r WHERE rank <= 10
