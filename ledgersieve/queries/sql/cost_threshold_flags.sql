SELECT event_id, event_time, y_true, s_raw, 1 / (1 + exp(least(-s_raw, 709))) AS probability,
  threshold, (s_raw >= threshold)::INT AS flagged
FROM (SELECT *, (SELECT threshold FROM {cost_curve} WHERE is_best) AS threshold FROM tree_preds_test)
