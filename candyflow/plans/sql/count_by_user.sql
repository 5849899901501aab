-- Events per handle as stored; null handles form one group.
SELECT "user", count(*) AS n
FROM crush_log
GROUP BY 1
