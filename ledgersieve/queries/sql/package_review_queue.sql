SELECT * EXCLUDE (n) FROM (
  SELECT row_number() OVER (
      ORDER BY s_raw DESC, event_time, event_id, y_true, p_uncal, amount NULLS LAST, orig_cnt_24h, pair_cnt_24h) AS rank,
    *, count(*) OVER () AS n
  FROM tree_preds_test)
WHERE rank <= {parts/final_k}
