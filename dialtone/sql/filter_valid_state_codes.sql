-- legacy rows whose stripped, upper-cased state is a known code
SELECT l.number, upper(regexp_replace(l.state, '^\s+|\s+$', '', 'g')) AS state_code
FROM legacy_numbers l
WHERE upper(regexp_replace(l.state, '^\s+|\s+$', '', 'g')) IN (SELECT state_code FROM state_dim)
