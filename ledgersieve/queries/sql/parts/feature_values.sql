-- One row per labelled row of a split and per feature.
WITH timed AS (FROM custom_features)
SELECT row_no, split, event_id, feature, nullif(value, 'NaN'::DOUBLE) AS value
FROM (
  SELECT row_number() OVER () AS row_no, split, event_id,
    COLUMNS(* EXCLUDE (split, event_id, event_time, label, step, event_type))::DOUBLE
  FROM {parts/split_rows} WHERE label IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_no, split, event_id))))
