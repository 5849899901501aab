-- Per stored colour: events of Velmora residents strictly between 14:00 and 15:00.
SELECT c.candy.color AS color, count(*) AS n
FROM crush_log c JOIN home_cities h ON c."user" = h."user"
WHERE h.city = 'Velmora' AND c.time_us > 50400000000 AND c.time_us < 54000000000
GROUP BY 1
