WITH e AS (SELECT c.batch_id AS b, c.ts, h.city
           FROM crush_log c LEFT JOIN home_cities h ON c."user" = h."user"),

marks AS (
  SELECT b, max(max(epoch_us(ts) // 1000)) OVER (
           ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS w_ms
  FROM e GROUP BY b),
kept AS (
  SELECT e.city, (epoch_us(e.ts) // 30000000) * 30000000 AS ws
  FROM e JOIN marks USING (b)
  WHERE e.ts IS NOT NULL
    AND (marks.w_ms IS NULL OR (epoch_us(e.ts) // 30000000) * 30000000 + 30000000 > marks.w_ms * 1000))

SELECT timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + 30000000)) AS window_end, city, count(*) AS n
FROM kept
WHERE ws + 30000000 <= (SELECT (max(epoch_us(ts)) // 1000 - 30000) * 1000 FROM crush_log)
GROUP BY ws, city
