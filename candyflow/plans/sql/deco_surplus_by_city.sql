-- Qualifying players and their summed surplus per home city (null for unknown).
WITH s AS (
  SELECT "user", h - w AS surplus
  FROM (SELECT "user",
               count(*) FILTER (WHERE candy.deco = 'HSTRIPES') AS h,
               count(*) FILTER (WHERE candy.deco = 'WRAPPED') AS w
        FROM crush_log WHERE "user" IS NOT NULL GROUP BY 1)
  WHERE w > 0 AND h > w)
SELECT hc.city, count(*) AS users, sum(s.surplus)::BIGINT AS surplus
FROM s LEFT JOIN home_cities hc ON s."user" = hc."user"
GROUP BY 1
