-- Non-null handles missing from the dimension, with counts, time range and a trim hint.
SELECT c."user", count(*) AS n, min(c.ts) AS first_ts, max(c.ts) AS last_ts,
       trim(c."user") IN (SELECT "user" FROM home_cities WHERE "user" IS NOT NULL) AS known_after_trim
FROM crush_log c
WHERE c."user" IS NOT NULL
  AND c."user" NOT IN (SELECT "user" FROM home_cities WHERE "user" IS NOT NULL)
GROUP BY 1
