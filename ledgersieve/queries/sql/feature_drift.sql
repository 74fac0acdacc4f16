WITH moments AS (
  SELECT split, feature, 1 - count(value) / count(*) AS missing_frac, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, median(value) AS median_value, min(value) = max(value) AS constant
  FROM {parts/feature_values} GROUP BY split, feature
)
SELECT m.* EXCLUDE (constant), (m.mean_value - t.mean_value) / if(t.constant, 1, t.std_value) AS shift
FROM moments m LEFT JOIN moments t ON t.feature = m.feature AND t.split = 'train'
