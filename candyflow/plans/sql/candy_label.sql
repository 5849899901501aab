-- COLOR/DECO label of every event.
SELECT event_id, batch_id, candy.color || '/' || candy.deco AS label FROM crush_log
