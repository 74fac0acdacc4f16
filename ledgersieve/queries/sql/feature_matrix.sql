SELECT event_id, event_time, label,
  [nullif(value, 'NaN'::DOUBLE)
   FOR value IN list_value(*COLUMNS(* EXCLUDE (event_id, event_time, label, step, event_type)))] AS features
FROM custom_features
