WITH probabilities AS (
  SELECT model, split, y_true, coalesce(p_cal, 1 / (1 + exp(-s_raw))) AS p FROM {parts/predictions}
), bands AS (
  SELECT model, split, {parts/bin_edges} AS edges
  FROM (SELECT model, split, list(p ORDER BY p) AS sorted FROM probabilities GROUP BY ALL)
)
SELECT model, split, len([edge FOR edge IN edges IF edge < p])::INT AS bin,
  count(*) AS n, avg(p) AS mean_pred, avg(y_true) AS frac_pos
FROM probabilities JOIN bands USING (model, split) GROUP BY ALL
