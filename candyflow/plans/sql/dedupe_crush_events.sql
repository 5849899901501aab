-- One row per event id: its delivery with the smallest batch id.
SELECT event_id, ts, "user", candy, time_us, batch_id
FROM crush_log
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id) = 1
