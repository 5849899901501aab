WITH e AS (
  SELECT "user" AS u, epoch_us(ts) AS t FROM crush_log WHERE "user" IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT u, t, CASE WHEN t - lag(t) OVER (PARTITION BY u ORDER BY t) <= 1800000000 THEN 0 ELSE 1 END AS opens FROM e),
n AS (SELECT u, t, sum(opens) OVER (PARTITION BY u ORDER BY t ROWS UNBOUNDED PRECEDING) AS no FROM g),
s AS (SELECT u, min(t) AS a, max(t) AS b, count(*) AS crushes FROM n GROUP BY u, no),
h AS (
  SELECT u, h, greatest(a, h * 3600000000) AS a, least(b, h * 3600000000 + 3599999999) AS b
  FROM (SELECT u, a, b, unnest(range(a // 3600000000, b // 3600000000 + 1)) AS h FROM s)),
o AS (SELECT x.h, x.a, count(DISTINCT y.u) AS online FROM (SELECT DISTINCT h, a FROM h) x JOIN h y ON x.h = y.h AND y.a <= x.a AND x.a <= y.b GROUP BY x.h, x.a),
p AS (SELECT h, a, online, row_number() OVER (PARTITION BY h ORDER BY online DESC, a) AS r FROM o),
d AS (SELECT h, count(DISTINCT u) AS players FROM h GROUP BY h)
SELECT timezone('UTC', make_timestamp(p.h * 3600000000)) AS hour, players, online AS peak, timezone('UTC', make_timestamp(p.a)) AS peak_at
FROM p JOIN d USING (h) WHERE r = 1
