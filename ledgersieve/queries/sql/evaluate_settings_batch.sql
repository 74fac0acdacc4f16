WITH requested AS (
  SELECT ok.*, split, event_id, event_time, y_true, score,
    coalesce(pi_train, avg(y_true) FILTER (split = 'valid') OVER request) AS pi_train,
    coalesce(pi_deploy, avg(y_true) FILTER (split = 'test') OVER request) AS pi_deploy
  FROM {validate_eval_settings} ok JOIN {parts/scores} USING (model, score_col) JOIN eval_settings USING (setting_id)
  WHERE status = 'ok' WINDOW request AS (PARTITION BY setting_id)
), corrected AS (
  SELECT * REPLACE (CASE WHEN adjust_prior THEN {parts/shifted_odds} / (1 + {parts/shifted_odds}) ELSE score END AS score)
  FROM requested
), tuning AS (
  SELECT setting_id AS series, score, y_true FROM corrected WHERE split = 'valid' AND policy = 'cost_threshold'
), tuned AS (
  SELECT setting_id, first(threshold ORDER BY c.fp * cost_fp + c.fn * cost_fn, threshold) AS cheapest
  FROM {parts/grid} JOIN {validate_eval_settings} ON series = setting_id GROUP BY setting_id
), ranked AS (
  SELECT *, count(*) OVER request AS n, row_number() OVER (request ORDER BY score DESC, event_time, event_id, y_true) AS rank
  FROM corrected LEFT JOIN tuned USING (setting_id) WHERE split = 'test' WINDOW request AS (PARTITION BY setting_id)
), cut AS (
  SELECT *, coalesce(cheapest, min(score) FILTER (rank <= {parts/k}) OVER (PARTITION BY setting_id)) AS threshold
  FROM ranked
), counted AS (
  SELECT setting_id, threshold, cost_fp, cost_fn, {parts/confusion} AS c
  FROM (SELECT *, if(policy = 'topk_strict', rank <= {parts/k}, score >= threshold) AS flag FROM cut) GROUP BY ALL
)
SELECT setting_id, threshold, c.*, c.fp * cost_fp + c.fn * cost_fn AS cost, (c.tp + c.fn) * cost_fn - cost AS savings
FROM counted
