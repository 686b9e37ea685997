-- raw state text to a known code (by code, else by name ignoring case and extra white space)
WITH inputs AS (
  SELECT DISTINCT state_input FROM (
    SELECT state AS state_input FROM number_listings UNION ALL SELECT region FROM number_listings
  ) WHERE state_input IS NOT NULL
),
k AS (
  SELECT state_input, upper(regexp_replace(state_input, '^\s+|\s+$', '', 'g')) AS code_key,
         lower(regexp_replace(regexp_replace(state_input, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key
  FROM inputs
)
SELECT k.state_input,
       coalesce(c.state_code, n.state_code, '') AS state_code,
       coalesce(c.state_name, n.state_name, '') AS state_name
FROM k
LEFT JOIN state_dim c ON upper(c.state_code) = k.code_key
LEFT JOIN state_dim n ON lower(regexp_replace(n.state_name, '\s+', ' ', 'g')) = k.name_key
