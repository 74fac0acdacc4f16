WITH counted AS (
  SELECT event_time::DATE AS event_date, threshold, count(*) AS n, {parts/confusion} AS c
  FROM (SELECT *, s_raw >= threshold AS flag FROM (SELECT *, {parts/valid_threshold} AS threshold FROM tree_preds_test))
  GROUP BY ALL
)
SELECT event_date, threshold, n, flagged_frac, tp, fp, fn, tn, precision, recall, cost, savings,
  sum(savings) OVER (ORDER BY event_date) AS running_savings
FROM {parts/decision_metrics}
