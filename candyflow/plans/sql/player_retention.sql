WITH d AS (
  SELECT DISTINCT "user" AS u, CAST(ts AS DATE) AS day FROM crush_log WHERE "user" IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT u, day, min(day) OVER (PARTITION BY u) AS first_day FROM d),
c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS day_no, count(*) AS players FROM f GROUP BY ALL)
SELECT first_day, day_no, players, players / max(players) FILTER (day_no = 0) OVER (PARTITION BY first_day) AS share FROM c
