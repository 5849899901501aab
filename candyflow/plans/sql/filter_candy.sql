-- RED events with HSTRIPES or VSTRIPES, all columns.
SELECT * FROM crush_log
WHERE candy.color IN ('RED') AND candy.deco IN ('HSTRIPES', 'VSTRIPES')
