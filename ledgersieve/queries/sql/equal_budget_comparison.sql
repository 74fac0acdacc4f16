WITH budgets(model, score_col, policy, k_frac) AS (
  SELECT *, 'topk_strict', unnest([0.005, 0.01, 0.015, 0.03]) FROM (VALUES ('hgb', 's_raw'), ('logistic', 'p_cal')))
SELECT model, k_frac, k, tp, fp, fn, tn, precision, recall, cost,
  cost - min(cost) OVER (PARTITION BY k_frac) AS extra_cost
FROM {parts/budget_outcomes}
