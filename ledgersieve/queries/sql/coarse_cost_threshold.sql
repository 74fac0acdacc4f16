WITH tuning AS (SELECT 1 AS series, p_cal AS score, y_true FROM logit_preds_valid)
SELECT threshold, c.fp, c.fn, (c.fp + 20 * c.fn)::DOUBLE AS cost
FROM {parts/grid} WHERE point % 20 = 0 AND point BETWEEN 20 AND 1980 ORDER BY cost, threshold LIMIT 1
