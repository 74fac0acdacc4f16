WITH tuning AS (SELECT 1 AS series, p_cal AS score, y_true FROM logit_preds_valid), best AS (
  SELECT (c.fp + 20 * c.fn)::DOUBLE AS valid_cost, threshold FROM {parts/grid} ORDER BY valid_cost, threshold LIMIT 1
), counted AS (
  SELECT 'p_cal' AS score_col, valid_cost, (SELECT count(*) FROM logit_preds_test) AS n, threshold,
    (SELECT {parts/confusion} FROM (SELECT y_true, p_cal >= threshold AS flag FROM logit_preds_test)) AS c
  FROM best
)
SELECT metrics.* EXCLUDE (score_col), pr_auc_valid, pr_auc_test
FROM {parts/decision_metrics} metrics JOIN {parts/test_quality} USING (score_col)
