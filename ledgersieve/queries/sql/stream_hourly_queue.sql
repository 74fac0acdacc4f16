SELECT date_trunc('hour', event_time) AS hour_start,
  row_number() OVER (PARTITION BY hour_start ORDER BY s_raw DESC, event_time, event_id, y_true)::INT AS rank,
  event_id, y_true, s_raw
FROM tree_preds_test QUALIFY rank <= 5
