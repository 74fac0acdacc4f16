SELECT h.* FROM raw_txns t JOIN {parts/pair_history} h
  ON h.name_orig IS NOT DISTINCT FROM t.name_orig AND h.name_dest IS NOT DISTINCT FROM t.name_dest
  AND h.step IS NOT DISTINCT FROM t.step
