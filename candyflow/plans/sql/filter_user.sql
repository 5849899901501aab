-- Events of the busiest non-null handle (ties: smallest handle), all columns.
SELECT * FROM crush_log
WHERE "user" = (SELECT "user" FROM crush_log WHERE "user" IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, "user" LIMIT 1)
