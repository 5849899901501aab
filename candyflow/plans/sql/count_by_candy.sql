-- Events per stored (colour, decoration) pair.
SELECT candy.color AS color, candy.deco AS deco, count(*) AS n
FROM crush_log
GROUP BY 1, 2
