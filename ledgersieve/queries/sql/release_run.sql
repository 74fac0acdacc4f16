WITH budgets(model, score_col, policy, k_frac) AS (
  VALUES ('hgb', 's_raw', 'topk_strict', 0.015), ('logistic', 'p_uncal', 'topk', 0.01))
SELECT model, score_col, policy, k_frac, n, k, threshold, flagged, tp, fp, fn, tn, precision, recall, cost, savings,
  pr_auc_valid, pr_auc_test
FROM {parts/budget_outcomes} JOIN {parts/test_quality} USING (model, score_col)
