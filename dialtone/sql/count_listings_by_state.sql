-- listings per state with the overall total and number of states
WITH c AS (
  SELECT CASE WHEN coalesce(state, '') = '' THEN 'Unknown' ELSE state END AS state, count(*) AS listings
  FROM legacy_numbers GROUP BY 1
)
SELECT state, CAST(listings AS BIGINT) AS listings,
       CAST(sum(listings) OVER () AS BIGINT) AS total_listings, CAST(count(*) OVER () AS BIGINT) AS n_states
FROM c
