WITH budgets(model, score_col, policy, k_frac) AS (VALUES ('logistic', 'p_cal', 'topk_strict', 0.01))
SELECT k, * EXCLUDE (model, score_col, policy, k_frac, k)
FROM {parts/budget_outcomes} JOIN {parts/test_quality} USING (model, score_col)
