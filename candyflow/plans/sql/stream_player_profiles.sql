WITH f AS (
  SELECT "user" AS u, ts, candy.color AS c
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id) AS r FROM crush_log) WHERE r = 1 AND "user" IS NOT NULL),
k AS (SELECT u, c, count(*) AS n FROM f GROUP BY u, c),
m AS (SELECT u, map_from_entries(list(struct_pack(key := c, value := n)) FILTER (c IS NOT NULL)) AS colors FROM k GROUP BY u),
t AS (SELECT u, count(*) AS crushes, min(ts) AS first_ts, max(ts) AS last_ts FROM f GROUP BY u)
SELECT t.u AS "user", crushes, first_ts, last_ts, coalesce(m.colors, MAP {}) AS colors FROM t JOIN m USING (u)
