-- Event ids on more than one row, with copies and arrival batches.
SELECT event_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM crush_log
GROUP BY 1
HAVING count(*) > 1
