SELECT column_name, count(*) AS n, n - count(value) AS n_null,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT COLUMNS(* EXCLUDE (event_id, event_time, step))::DOUBLE FROM {build_feature_table})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
