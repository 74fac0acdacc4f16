SELECT row_no, split, event_id, feature, if(train_median IS NULL, NULL, coalesce(value, train_median)) AS value
FROM (
  SELECT *, median(value) FILTER (split = 'train') OVER (PARTITION BY feature) AS train_median
  FROM {parts/feature_values})
