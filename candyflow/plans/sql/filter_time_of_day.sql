-- Events strictly between 12:00 and 13:00, all columns.
SELECT * FROM crush_log WHERE time_us > 43200000000 AND time_us < 46800000000
