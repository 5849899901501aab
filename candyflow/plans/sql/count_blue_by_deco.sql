-- BLUE events per stored decoration value.
SELECT candy.deco AS deco, count(*) AS n
FROM crush_log
WHERE candy.color = 'BLUE'
GROUP BY 1
