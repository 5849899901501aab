-- WRAPPED events strictly between 12:00 and 13:00 (microseconds since midnight).
SELECT count(*) AS n
FROM crush_log
WHERE candy.deco = 'WRAPPED' AND time_us > 43200000000 AND time_us < 46800000000
