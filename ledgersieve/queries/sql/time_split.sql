WITH timed AS (FROM custom_features)
SELECT split, event_id, event_time, label FROM {parts/split_rows}
