WITH hours AS (SELECT name_orig, step, count(*) AS peers FROM raw_txns GROUP BY ALL)
SELECT sum(peers)::BIGINT AS n, 0::BIGINT AS bad_rows_timestamp,
  coalesce(sum(peers) FILTER (h.step IS NULL), 0)::BIGINT AS bad_rows_window_boundary,
  sum(peers * cnt_24h)::BIGINT AS strict_total,
  sum(peers * (cnt_24h + if(h.step IS NULL, 0, peers)))::BIGINT AS inclusive_total
FROM hours JOIN {parts/account_history} h
  ON side = 'orig' AND account IS NOT DISTINCT FROM name_orig AND h.step IS NOT DISTINCT FROM hours.step
