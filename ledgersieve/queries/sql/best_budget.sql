WITH lengths AS (
  SELECT split, n, rank AS k,
    (sum(1 - y_true) OVER queue + 20 * (sum(y_true) OVER (PARTITION BY split) - sum(y_true) OVER queue))::DOUBLE AS cost
  FROM {parts/ranked} WHERE score_col = 's_raw' WINDOW queue AS (PARTITION BY split ORDER BY rank)
), best AS (
  SELECT k, cost, n AS whole, k * (SELECT count(*) FROM tree_preds_test) AS share
  FROM lengths WHERE split = 'valid' ORDER BY cost, k LIMIT 1
)
SELECT best.k AS valid_k, best.cost AS valid_cost, best.k / whole AS k_frac, test.k AS test_k, test.cost AS test_cost,
  (SELECT min(cost) FROM lengths WHERE split = 'test') AS best_test_cost
FROM best JOIN lengths test ON test.split = 'test' AND test.k = {parts/exact_k}
