-- Rows per epoch-aligned 30-second window of ts and home city; every row counts.
SELECT timezone('UTC', make_timestamp((epoch_us(c.ts) // 30000000) * 30000000)) AS window_start,
       timezone('UTC', make_timestamp((epoch_us(c.ts) // 30000000) * 30000000 + 30000000)) AS window_end,
       h.city, count(*) AS n
FROM crush_log c LEFT JOIN home_cities h ON c."user" = h."user"
WHERE c.ts IS NOT NULL
GROUP BY 1, 2, 3
