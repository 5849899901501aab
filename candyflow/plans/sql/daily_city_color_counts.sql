-- Rows per (UTC day, home city, stored colour); rows without ts are left out.
SELECT CAST(timezone('UTC', c.ts) AS DATE) AS day, h.city, c.candy.color AS color, count(*) AS n
FROM crush_log c LEFT JOIN home_cities h ON c."user" = h."user"
WHERE c.ts IS NOT NULL
GROUP BY 1, 2, 3
