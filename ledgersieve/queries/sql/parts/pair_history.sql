SELECT now.name_orig, now.name_dest, now.step::INT AS step, count(past.seen) AS pair_cnt_24h
FROM (SELECT DISTINCT name_orig, name_dest, step FROM raw_txns) now
LEFT JOIN (SELECT *, true AS seen FROM raw_txns) past
  ON past.name_orig IS NOT DISTINCT FROM now.name_orig AND past.name_dest IS NOT DISTINCT FROM now.name_dest
  AND (now.step - past.step BETWEEN 1 AND 24 OR (now.step IS NULL AND past.step IS NULL))
GROUP BY ALL
