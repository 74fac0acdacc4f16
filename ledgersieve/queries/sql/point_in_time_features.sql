WITH messages AS (SELECT DISTINCT message_id, step, name_orig, name_dest FROM txn_deliveries WHERE step IS NOT NULL),
sent AS (
  SELECT message_id, count(*) FILTER (m.step - t.step <= 24) AS orig_cnt_24h,
    coalesce(sum(amount) FILTER (m.step - t.step <= 24), 0) AS orig_amt_sum_24h,
    coalesce(3600e0 * min(m.step - t.step), -1) AS orig_idle_s,
    count(*) FILTER (m.step - t.step <= 24 AND t.name_dest IS NOT DISTINCT FROM m.name_dest) AS pair_cnt_24h
  FROM messages m LEFT JOIN raw_txns t ON t.name_orig IS NOT DISTINCT FROM m.name_orig AND t.step < m.step
  GROUP BY message_id
), received AS (
  SELECT message_id, count(*) FILTER (m.step - t.step <= 24) AS dest_cnt_24h,
    coalesce(sum(amount) FILTER (m.step - t.step <= 24), 0) AS dest_amt_sum_24h,
    coalesce(3600e0 * min(m.step - t.step), -1) AS dest_idle_s
  FROM messages m LEFT JOIN raw_txns t ON t.name_dest IS NOT DISTINCT FROM m.name_dest AND t.step < m.step
  GROUP BY message_id
)
SELECT * EXCLUDE (pair_cnt_24h), pair_cnt_24h FROM sent JOIN received USING (message_id)
