-- Every event with its timestamp, or 1970-01-01 plus its time of day.
SELECT *, coalesce(ts, make_timestamp(time_us)::TIMESTAMPTZ) AS event_ts FROM crush_log
