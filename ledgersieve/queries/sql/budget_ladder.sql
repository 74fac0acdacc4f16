WITH budgets(model, score_col, policy, k_frac) AS (
  SELECT 'logistic', 'p_uncal', policy, unnest([0.001, 0.005, 0.01]) FROM unnest(['topk_strict', 'topk']) AS t(policy))
SELECT policy, k_frac, k, threshold, flagged, tp, fp, fn, tn, precision, recall, cost FROM {parts/budget_outcomes}
