SELECT rank, event_id, event_time, y_true, score AS s_raw, (rank <= {parts/final_k})::INT AS flag_strict,
  (rank() OVER (ORDER BY score DESC) <= {parts/final_k})::INT AS flag_with_ties
FROM {parts/ranked} WHERE score_col = 's_raw' AND split = 'test'
