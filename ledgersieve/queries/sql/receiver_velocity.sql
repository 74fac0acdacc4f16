SELECT name_dest, h.step, amount, cnt_1h AS dest_cnt_1h, cnt_6h AS dest_cnt_6h, cnt_24h AS dest_cnt_24h,
  amt_sum_24h AS dest_amt_sum_24h
FROM raw_txns t JOIN {parts/account_history} h
  ON side = 'dest' AND account IS NOT DISTINCT FROM name_dest AND h.step IS NOT DISTINCT FROM t.step
