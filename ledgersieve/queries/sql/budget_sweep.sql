WITH budgets(model, score_col, policy, k_frac) AS (
  SELECT 'hgb', 's_raw', 'topk_strict', range / 400 FROM range(4, 13))
SELECT k_frac, k, threshold, tp, fp, fn, tn, precision, recall, cost, cost_per_review, fp_per_tp
FROM {parts/budget_outcomes}
