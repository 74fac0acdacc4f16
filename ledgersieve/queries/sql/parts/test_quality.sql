WITH quality AS {model_quality}
SELECT model, score_col, v.average_precision AS pr_auc_valid, t.average_precision AS pr_auc_test,
  t.p_mean, t.p_p95, t.p_p99, t.p_max
FROM quality v JOIN quality t USING (model, score_col) WHERE v.split = 'valid' AND t.split = 'test'
