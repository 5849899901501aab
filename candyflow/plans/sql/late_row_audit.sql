-- Per arrival batch: rows, rows without ts, rows behind the 30-second watermark, worst lag.
WITH marks AS (
  SELECT batch_id,
         max(max(epoch_us(ts))) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 30000000 AS wm_us
  FROM crush_log GROUP BY batch_id)
SELECT c.batch_id, count(*) AS rows, count(*) FILTER (WHERE c.ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE epoch_us(c.ts) < m.wm_us) AS late,
       max((m.wm_us - epoch_us(c.ts)) // 1000000) FILTER (WHERE epoch_us(c.ts) < m.wm_us) AS max_lag_s
FROM crush_log c JOIN marks m USING (batch_id)
GROUP BY 1
