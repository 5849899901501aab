-- Every tick as (index, time, crushes it stands for).
SELECT tick AS idx, tick_ts AS ts, tick % 10 AS n_crushes FROM rate_ticks
