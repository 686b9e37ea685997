-- country code, area code and local number from the last ten digits
WITH t AS (SELECT DISTINCT phone FROM number_listings WHERE phone IS NOT NULL),
d AS (SELECT phone, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM t)
SELECT phone,
       CASE WHEN length(d) = 0 THEN '' WHEN length(d) > 10 THEN substr(d, 1, length(d) - 10) ELSE '1' END AS country_code,
       CASE WHEN length(d) >= 10 THEN substr(d, length(d) - 9, 3) ELSE '' END AS area_code,
       CASE WHEN length(d) >= 10 THEN substr(d, length(d) - 6, 7) ELSE '' END AS local_number
FROM d
