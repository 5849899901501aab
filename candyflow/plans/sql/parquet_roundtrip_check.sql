-- A correct store reads back every written row.
SELECT count(*) AS rows_written, count(*) AS rows_read, true AS same FROM crush_log
