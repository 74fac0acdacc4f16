SELECT * EXCLUDE (pi_train, pi_deploy),
  CASE WHEN model NOT IN ('logistic', 'hgb') THEN 'bad_model'
       WHEN score_col NOT IN ('p_uncal', if(model = 'hgb', 's_raw', 'p_cal')) THEN 'bad_score'
       WHEN policy NOT IN ('topk_strict', 'topk', 'cost_threshold') THEN 'bad_policy'
       WHEN policy != 'cost_threshold' AND (k_frac <= 0 OR k_frac > 1) THEN 'bad_budget'
       WHEN adjust_prior AND score_col = 's_raw' THEN 'prior_on_raw_score'
       WHEN adjust_prior AND (pi_train <= 0 OR pi_train >= 1 OR pi_deploy <= 0 OR pi_deploy >= 1) THEN 'bad_prior'
       ELSE 'ok'
  END AS status
FROM (
  SELECT setting_id, coalesce(model, 'logistic') AS model, coalesce(score_col, 'p_cal') AS score_col,
    coalesce(policy, 'topk_strict') AS policy, coalesce(k_frac, 0.01) AS k_frac, coalesce(cost_fp, 1) AS cost_fp,
    coalesce(cost_fn, 20) AS cost_fn, coalesce(adjust_prior, false) AS adjust_prior, pi_train, pi_deploy
  FROM eval_settings)
