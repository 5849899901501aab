-- Events per home city of the byte-equal handle; unknown players in the null group.
SELECT h.city, count(*) AS n
FROM crush_log c LEFT JOIN home_cities h ON c."user" = h."user"
GROUP BY 1
