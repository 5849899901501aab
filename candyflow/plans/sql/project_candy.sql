-- The candy fields of every event.
SELECT candy.color AS color, candy.deco AS deco FROM crush_log
