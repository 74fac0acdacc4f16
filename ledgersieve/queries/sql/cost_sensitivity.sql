WITH tuning AS (SELECT 1 AS series, s_raw AS score, y_true FROM tree_preds_valid), best AS (
  SELECT cost_fn, threshold, (c.fp + cost_fn * c.fn)::DOUBLE AS valid_cost
  FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS cost_fn FROM {parts/grid})
  QUALIFY row_number() OVER (PARTITION BY cost_fn ORDER BY valid_cost, threshold) = 1
), counted AS (
  SELECT *, (SELECT {parts/confusion} FROM (SELECT y_true, s_raw >= threshold AS flag FROM tree_preds_test)) AS c
  FROM best
)
SELECT cost_fn, threshold, valid_cost, c.*, (c.fp + cost_fn * c.fn)::DOUBLE AS test_cost,
  cost_fn * (c.tp + c.fn) - test_cost AS savings
FROM counted
