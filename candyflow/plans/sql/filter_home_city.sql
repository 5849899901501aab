-- Events of Velmora residents, all columns of the event.
SELECT c.* FROM crush_log c
WHERE c."user" IN (SELECT "user" FROM home_cities WHERE city = 'Velmora')
