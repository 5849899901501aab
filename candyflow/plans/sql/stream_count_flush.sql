WITH RECURSIVE

e AS (SELECT batch_id AS b, ts FROM crush_log),
r AS (SELECT batch_id AS b, "user" AS u, candy.color AS k
      FROM crush_log WHERE "user" IS NOT NULL AND candy.color IS NOT NULL),

marks AS (
  SELECT b, max(max(epoch_us(ts) // 1000)) OVER (
           ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS w_ms
  FROM e GROUP BY b),
calls AS (
  SELECT k, b, coalesce(marks.w_ms, 0) AS w, count(*) AS n,
         row_number() OVER (PARTITION BY k ORDER BY b) AS i
  FROM r JOIN marks USING (b) GROUP BY k, b, marks.w_ms),
states AS (
  SELECT k, i, w AS start_ms, n, 0 AS pid FROM calls WHERE i = 1
  UNION ALL
  SELECT c.k, c.i,
         CASE WHEN s.n > 1000 THEN c.w ELSE s.start_ms END,
         CASE WHEN s.n > 1000 THEN c.n ELSE s.n + c.n END,
         CASE WHEN s.n > 1000 THEN s.pid + 1 ELSE s.pid END
  FROM states s JOIN calls c ON c.k = s.k AND c.i = s.i + 1),
emitted AS (
  SELECT s.k, s.pid, s.start_ms, c.w AS end_ms, s.n
  FROM states s JOIN calls c ON c.k = s.k AND c.i = s.i + 1
  WHERE s.n > 1000),
members AS (
  SELECT r.k, st.pid, r.u, count(*) AS cnt
  FROM r JOIN calls c ON c.k = r.k AND c.b = r.b JOIN states st ON st.k = c.k AND st.i = c.i
  GROUP BY 1, 2, 3),
maps AS (
  SELECT k, pid, map_from_entries(list(struct_pack(key := u, value := cnt))) AS user_count
  FROM members GROUP BY 1, 2)
SELECT emitted.k AS "key", timezone('UTC', make_timestamp(emitted.start_ms * 1000)) AS window_start,
       timezone('UTC', make_timestamp(emitted.end_ms * 1000)) AS window_end,
       emitted.n AS key_count, maps.user_count
FROM emitted JOIN maps USING (k, pid)
