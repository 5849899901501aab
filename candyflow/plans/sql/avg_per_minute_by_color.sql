-- Events per occupied minute for each exact colour that occurs.
SELECT candy.color AS color, count(*) AS events,
       count(DISTINCT time_us // 60000000) AS minutes,
       count(*)::DOUBLE / count(DISTINCT time_us // 60000000) AS avg
FROM crush_log
WHERE candy.color IN ('RED', 'PURPLE', 'ORANGE', 'YELLOW', 'BLUE', 'GREEN')
GROUP BY 1
