WITH sizes AS (
  SELECT label, count(split) AS n_class
  FROM (VALUES (0), (1)) AS classes(label) LEFT JOIN (FROM {time_split} WHERE split = 'train') USING (label)
  GROUP BY label
)
SELECT label, n_class, sum(n_class) OVER () / nullif(2 * n_class, 0) AS balanced_weight,
  if(label = 0, 1, (sum(n_class) OVER () - n_class) / greatest(n_class, 1)) AS tree_weight
FROM sizes
