-- Every row of the stream, landed once.
SELECT * FROM crush_log
