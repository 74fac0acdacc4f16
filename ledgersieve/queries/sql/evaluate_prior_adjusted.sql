WITH rated AS (
  SELECT *, p_cal AS score, (SELECT avg(y_true) FROM logit_preds_valid) AS pi_train, avg(y_true) OVER () AS pi_deploy,
    count(*) OVER () AS n, 0.01 AS k_frac
  FROM logit_preds_test
), flags AS (
  SELECT *, {parts/shifted_odds} / (1 + {parts/shifted_odds}) AS p,
    row_number() OVER (ORDER BY p DESC, event_time, event_id, y_true) <= {parts/k} AS flag
  FROM rated
), counted AS (
  SELECT pi_train, pi_deploy, n, min(p) FILTER (flag) AS threshold, {parts/confusion} AS c,
    avg(p) AS p_mean, quantile_cont(p, 0.95) AS p_p95, quantile_cont(p, 0.99) AS p_p99, max(p) AS p_max
  FROM flags GROUP BY ALL
)
SELECT pi_train, pi_deploy, n, flagged AS k, threshold, tp, fp, fn, tn, precision, recall, cost, savings,
  p_mean, p_p95, p_p99, p_max
FROM {parts/decision_metrics}
