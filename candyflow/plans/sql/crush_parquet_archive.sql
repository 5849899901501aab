-- The stored rows of the busiest non-null handle, read with the condition in the scan.
SELECT * FROM crush_log
WHERE "user" = (SELECT "user" FROM crush_log WHERE "user" IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, "user" LIMIT 1)
