-- distinct valid (state, npa) pairs of stored area-code payloads ({data: [{state, npa}]})
WITH entries AS (
  SELECT unnest(json_extract(body, '$.data[*]')) AS x
  FROM lookup_snapshots
  WHERE dataset = 'npa_payload' AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
pairs AS (
  SELECT CASE WHEN json_type(x, '$.state') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(x, '$.state') END AS state,
         CASE WHEN json_type(x, '$.npa') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(x, '$.npa') END AS npa
  FROM entries
  WHERE json_type(x) = 'OBJECT'
)
SELECT DISTINCT upper(state) AS state, npa
FROM pairs
WHERE coalesce(state, '') <> '' AND coalesce(npa, '') <> '' AND length(npa) = 3
