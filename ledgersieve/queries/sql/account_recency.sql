SELECT side, account, step,
  coalesce(3600e0 * (step - lag(step) OVER (PARTITION BY side, account ORDER BY step)), -1) AS time_since_last_s
FROM {parts/sides}
