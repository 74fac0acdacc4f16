WITH tuning AS (SELECT 1 AS series, s_raw AS score, y_true FROM tree_preds_valid)
SELECT row_number() OVER (ORDER BY threshold)::INT AS point, threshold, c.*, (c.fp + 20 * c.fn)::DOUBLE AS cost,
  row_number() OVER (ORDER BY cost, threshold) = 1 AS is_best
FROM (SELECT DISTINCT threshold, c FROM {parts/grid})
