-- The advanced report as labelled values.
SELECT 'blue_per_minute' AS question, NULL::VARCHAR AS grp,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*)::DOUBLE / count(DISTINCT time_us // 60000000) END AS value
FROM crush_log WHERE candy.color = 'BLUE'
UNION ALL
SELECT 'deco_surplus', "user", (h - w)::DOUBLE
FROM (SELECT "user",
             count(*) FILTER (WHERE candy.deco = 'HSTRIPES') AS h,
             count(*) FILTER (WHERE candy.deco = 'WRAPPED') AS w
      FROM crush_log WHERE "user" IS NOT NULL GROUP BY 1)
WHERE w > 0 AND h > w
UNION ALL
SELECT 'city_events', h.city, count(*)::DOUBLE
FROM crush_log c JOIN home_cities h ON c."user" = h."user"
WHERE h.city IS NOT NULL
GROUP BY 2
