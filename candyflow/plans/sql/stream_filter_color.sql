-- Streamed RED rows, unchanged.
SELECT * FROM crush_log WHERE candy.color = 'RED'
