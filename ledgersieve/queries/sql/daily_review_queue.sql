SELECT event_date, rank, event_id, event_time, y_true, s_raw FROM (
  SELECT *, event_time::DATE AS event_date, count(*) OVER one_day AS n,
    row_number() OVER (one_day ORDER BY s_raw DESC, event_time, event_id, y_true) AS rank
  FROM tree_preds_test WINDOW one_day AS (PARTITION BY event_time::DATE))
WHERE rank <= {parts/final_k}
