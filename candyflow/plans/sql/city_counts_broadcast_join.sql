-- Events per non-null home city of players found in the dimension.
SELECT h.city, count(*) AS n
FROM crush_log c JOIN home_cities h ON c."user" = h."user"
WHERE h.city IS NOT NULL
GROUP BY 1
