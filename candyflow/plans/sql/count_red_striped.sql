-- RED events with a striped decoration; null candy or fields never match.
SELECT count(*) AS n
FROM crush_log
WHERE candy.color = 'RED' AND candy.deco IN ('HSTRIPES', 'VSTRIPES')
