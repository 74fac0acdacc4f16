-- The relation "counted", with its confusion counts c turned into all decision metrics.
SELECT *, 20e0 * (tp + fn) AS flag_none_cost, flag_none_cost - cost AS savings,
  cost / greatest(flagged, 1) AS cost_per_review, fp / greatest(tp, 1) AS fp_per_tp
FROM (SELECT * EXCLUDE (c), c.tp + c.fp AS flagged, flagged / n AS flagged_frac, unnest({parts/outcome}) FROM counted)
