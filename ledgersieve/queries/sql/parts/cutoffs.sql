-- The 70% and 85% quantiles of event_time in the relation "timed", in whole microseconds.
WITH sorted AS (
  SELECT count(*) AS n, list(epoch_us(event_time) ORDER BY event_time) AS micros FROM timed WHERE event_time IS NOT NULL
), cutoffs AS (
  SELECT n, [make_timestamp(micros[at_100 // 100 + 1]
             + round((micros[(at_100 + 99) // 100 + 1] - micros[at_100 // 100 + 1]) * (at_100 % 100) / 100)::BIGINT)
             FOR at_100 IN [70 * (n - 1), 85 * (n - 1)]] AS t
  FROM sorted
)
SELECT n, t[1] AS t1, t[2] AS t2 FROM cutoffs
