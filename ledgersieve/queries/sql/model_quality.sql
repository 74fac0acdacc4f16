WITH ranking AS (
  SELECT model, score_col, split, sum(tp / (tp + fp) * hits / greatest(frauds, 1)) AS average_precision
  FROM {parts/levels} GROUP BY ALL
)
SELECT model, score_col, split, count(*) AS n, avg(y_true) AS fraud_rate, average_precision,
  avg((score - y_true) ^ 2) FILTER (score_col != 's_raw') AS brier, avg(score) AS p_mean,
  quantile_cont(score, 0.95) AS p_p95, quantile_cont(score, 0.99) AS p_p99, max(score) AS p_max
FROM {parts/scores} JOIN ranking USING (model, score_col, split) GROUP BY ALL
