-- '(AAA) BBB-CCCC' for North American numbers, else the phone with outer white space removed
WITH t AS (SELECT DISTINCT phone FROM number_listings WHERE phone IS NOT NULL),
d AS (SELECT phone, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM t),
n AS (SELECT phone, CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS n FROM d)
SELECT phone,
       CASE WHEN length(n) = 10 THEN '(' || substr(n, 1, 3) || ') ' || substr(n, 4, 3) || '-' || substr(n, 7, 4)
            ELSE regexp_replace(phone, '^\s+|\s+$', '', 'g') END AS canonical
FROM n
