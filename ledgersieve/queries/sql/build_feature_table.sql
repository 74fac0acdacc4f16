WITH history AS {parts/account_history}, events AS (
  SELECT *, row_number() OVER (ORDER BY step NULLS FIRST, event_id, label NULLS LAST) AS turn
  FROM {ingest_transactions}
), own AS (
  SELECT event_id, event_time, step, label, amount, unnest({parts/transaction_features}), entity_orig, entity_dest,
    coalesce(3600e0 * (step - lag(step) OVER (PARTITION BY entity_orig ORDER BY turn)), -1) AS orig_gap,
    coalesce(3600e0 * (step - lag(step) OVER (PARTITION BY entity_dest ORDER BY turn)), -1) AS dest_gap
  FROM events
)
SELECT own.* EXCLUDE (entity_orig, entity_dest, orig_gap, dest_gap),
  o.cnt_1h AS orig_cnt_1h, o.cnt_6h AS orig_cnt_6h, o.cnt_24h AS orig_cnt_24h, o.amt_sum_24h AS orig_amt_sum_24h,
  orig_gap AS orig_time_since_last_s,
  d.cnt_1h AS dest_cnt_1h, d.cnt_6h AS dest_cnt_6h, d.cnt_24h AS dest_cnt_24h, d.amt_sum_24h AS dest_amt_sum_24h,
  dest_gap AS dest_time_since_last_s, pair_cnt_24h
FROM own
JOIN history o ON o.side = 'orig' AND o.account IS NOT DISTINCT FROM entity_orig AND o.step IS NOT DISTINCT FROM own.step
JOIN history d ON d.side = 'dest' AND d.account IS NOT DISTINCT FROM entity_dest AND d.step IS NOT DISTINCT FROM own.step
JOIN {parts/pair_history} p ON p.name_orig IS NOT DISTINCT FROM entity_orig
  AND p.name_dest IS NOT DISTINCT FROM entity_dest AND p.step IS NOT DISTINCT FROM own.step
