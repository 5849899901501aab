-- HSTRIPES minus WRAPPED per player with at least one WRAPPED and a positive surplus.
SELECT "user", h - w AS surplus
FROM (SELECT "user",
             count(*) FILTER (WHERE candy.deco = 'HSTRIPES') AS h,
             count(*) FILTER (WHERE candy.deco = 'WRAPPED') AS w
      FROM crush_log WHERE "user" IS NOT NULL GROUP BY 1)
WHERE w > 0 AND h > w
