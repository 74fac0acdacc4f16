WITH bands AS (
  SELECT 'logistic' AS model, {parts/bin_edges} AS edges
  FROM (SELECT list(p_cal ORDER BY p_cal) AS sorted FROM logit_preds_valid)
)
SELECT len([edge FOR edge IN edges IF edge < p_cal])::INT AS bin,
  count(*) FILTER (split = 'valid') AS n_valid, count(*) FILTER (split = 'test') AS n_test,
  n_valid / sum(n_valid) OVER () AS share_valid, n_test / sum(n_test) OVER () AS share_test,
  avg(y_true) FILTER (split = 'valid') AS fraud_rate_valid, avg(y_true) FILTER (split = 'test') AS fraud_rate_test
FROM {parts/predictions} JOIN bands USING (model) GROUP BY bin
