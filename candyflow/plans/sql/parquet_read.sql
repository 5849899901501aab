-- Every stored event, read back unchanged.
SELECT * FROM crush_log
