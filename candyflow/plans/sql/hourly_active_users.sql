-- Distinct players and events per (UTC hour, home city).
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', c.ts))) AS hour, h.city,
       count(DISTINCT c."user") AS users, count(*) AS events
FROM crush_log c LEFT JOIN home_cities h ON c."user" = h."user"
WHERE c.ts IS NOT NULL AND c."user" IS NOT NULL
GROUP BY 1, 2
