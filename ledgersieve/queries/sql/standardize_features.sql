WITH filled AS {parts/filled_values}, train AS (
  SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
  FROM filled WHERE split = 'train' GROUP BY feature
), prepared AS (
  SELECT row_no, split, event_id, feature, (value - mean) / deviation AS value FROM filled LEFT JOIN train USING (feature)
)
SELECT * FROM {parts/feature_rows}
