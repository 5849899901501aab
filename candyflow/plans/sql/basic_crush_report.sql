-- The basic report as labelled counts; single counts are always present.
WITH e AS (SELECT c.*, h.city FROM crush_log c LEFT JOIN home_cities h ON c."user" = h."user")
SELECT 'events' AS question, NULL::VARCHAR AS grp, count(*) AS n FROM e
UNION ALL
SELECT 'red_striped', NULL, count(*) FROM e
WHERE candy.color = 'RED' AND candy.deco IN ('HSTRIPES', 'VSTRIPES')
UNION ALL
SELECT 'wrapped_12_13', NULL, count(*) FROM e
WHERE candy.deco = 'WRAPPED' AND time_us > 43200000000 AND time_us < 46800000000
UNION ALL
SELECT 'by_color', candy.color, count(*) FROM e GROUP BY 2
UNION ALL
SELECT 'blue_by_deco', candy.deco, count(*) FROM e WHERE candy.color = 'BLUE' GROUP BY 2
UNION ALL
SELECT 'by_city', city, count(*) FROM e GROUP BY 2
UNION ALL
SELECT 'city_colors_14_15', candy.color, count(*) FROM e
WHERE city = 'Velmora' AND time_us > 50400000000 AND time_us < 54000000000 GROUP BY 2
