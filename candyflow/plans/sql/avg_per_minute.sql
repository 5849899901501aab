-- BLUE events per occupied minute of the day.
SELECT count(*) AS events,
       count(DISTINCT time_us // 60000000) AS minutes,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*)::DOUBLE / count(DISTINCT time_us // 60000000) END AS avg
FROM crush_log
WHERE candy.color = 'BLUE'
