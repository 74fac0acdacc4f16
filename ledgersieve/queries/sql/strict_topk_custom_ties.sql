WITH ranked AS (
  SELECT *, 0.015 AS k_frac, count(*) OVER () AS n,
    row_number() OVER (ORDER BY s_raw DESC, pair_cnt_24h, amount NULLS LAST, event_id, y_true) AS rank
  FROM tree_preds_test
), counted AS (
  SELECT n, min(s_raw) FILTER (flag) AS threshold, {parts/confusion} AS c
  FROM (SELECT *, rank <= {parts/k} AS flag FROM ranked) GROUP BY n
)
SELECT flagged AS k, threshold, flagged_frac, tp, fp, fn, tn, precision, recall, cost, cost_per_review, fp_per_tp
FROM {parts/decision_metrics}
