SELECT name_orig, h.step, amount, cnt_1h AS orig_cnt_1h, cnt_6h AS orig_cnt_6h, cnt_24h AS orig_cnt_24h,
  amt_sum_24h AS orig_amt_sum_24h
FROM raw_txns t JOIN {parts/account_history} h
  ON side = 'orig' AND account IS NOT DISTINCT FROM name_orig AND h.step IS NOT DISTINCT FROM t.step
