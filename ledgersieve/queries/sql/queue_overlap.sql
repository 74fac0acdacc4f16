SELECT event_id, min(rank) FILTER (model = 'hgb') AS tree_rank, min(rank) FILTER (model = 'logistic') AS logit_rank,
  if(count(DISTINCT model) FILTER (queued) = 2, 'both', min(model) FILTER (queued)) AS queued_by,
  max(y_true) AS any_fraud
FROM (SELECT *, rank <= {parts/final_k} AS queued FROM {parts/ranked})
WHERE split = 'test' AND score_col != 'p_uncal' GROUP BY event_id HAVING bool_or(queued)
