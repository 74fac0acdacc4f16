-- The test outcome of each row of the relation "budgets": model, score_col, policy and k_frac.
WITH sized AS (
  SELECT *, {parts/k} AS k FROM budgets JOIN {parts/ranked} USING (model, score_col) WHERE split = 'test'
), cut AS (
  SELECT *, min(score) FILTER (rank <= k) OVER (PARTITION BY model, score_col, policy, k_frac) AS threshold FROM sized
), counted AS (
  SELECT model, score_col, policy, k_frac::DOUBLE AS k_frac, n, k, threshold, {parts/confusion} AS c
  FROM (SELECT *, if(policy = 'topk', score >= threshold, rank <= k) AS flag FROM cut) GROUP BY ALL
)
SELECT * FROM {parts/decision_metrics}
