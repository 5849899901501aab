-- Every event with the home city of its byte-equal handle.
SELECT c.*, h.city FROM crush_log c LEFT JOIN home_cities h ON c."user" = h."user"
