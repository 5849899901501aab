-- Events per stored colour value; null candy or colour is one null group.
SELECT candy.color AS color, count(*) AS n
FROM crush_log
GROUP BY 1
