WITH windowed AS (
  SELECT time_bucket(INTERVAL 6 HOUR, event_time) - unnest([0, 6, 12, 18]) * INTERVAL 1 HOUR AS window_start,
    y_true, p_cal, p_cal >= 1 / 21 AS flag
  FROM logit_preds_test
)
SELECT window_start, unnest({parts/outcome}), brier
FROM (SELECT window_start, {parts/confusion} AS c, avg((p_cal - y_true) ^ 2) AS brier FROM windowed GROUP BY ALL)
