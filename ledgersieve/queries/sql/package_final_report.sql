WITH budgets(model, score_col, policy, k_frac) AS (VALUES ('hgb', 's_raw', 'topk_strict', 0.015))
SELECT model, score_col, policy, k_frac, k, threshold AS threshold_at_k, 1e0 AS cost_fp, 20e0 AS cost_fn,
  n, flagged, flagged_frac, tp, fp, fn, tn, precision, recall, cost AS test_cost, flag_none_cost, savings,
  cost_per_review, fp / nullif(tp, 0) AS fp_per_tp
FROM {parts/budget_outcomes}
