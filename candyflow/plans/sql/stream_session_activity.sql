WITH e AS (
  SELECT "user" AS u, epoch_us(ts) AS t FROM crush_log WHERE "user" IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT u, t, CASE WHEN t - lag(t) OVER (PARTITION BY u ORDER BY t) <= 1800000000 THEN 0 ELSE 1 END AS opens FROM e),
n AS (SELECT u, t, sum(opens) OVER (PARTITION BY u ORDER BY t ROWS UNBOUNDED PRECEDING) AS no FROM g),
s AS (SELECT u, min(t) AS a, max(t) AS b, count(*) AS crushes FROM n GROUP BY u, no)
SELECT u AS "user", timezone('UTC', make_timestamp(a)) AS session_start, timezone('UTC', make_timestamp(b)) AS session_end,
       (b - a) // 1000000 AS length_s, crushes FROM s
