WITH queue AS (
  SELECT rank AS k, (sum(y_true) OVER (ORDER BY rank))::BIGINT AS frauds, sum(y_true) OVER () AS all_frauds,
    coalesce(sum(amount) FILTER (y_true = 1) OVER (ORDER BY rank), 0) AS fraud_amount,
    sum(amount) FILTER (y_true = 1) OVER () AS all_amount
  FROM {parts/ranked} WHERE score_col = 's_raw' AND split = 'test'
), depths AS (
  SELECT range::INT AS depth_pct, range * (SELECT count(*) FROM queue) AS share, 100 AS whole FROM range(1, 101)
)
SELECT depth_pct, k, frauds, fraud_amount, frauds / k AS precision, frauds / greatest(all_frauds, 1) AS recall,
  coalesce(fraud_amount / nullif(all_amount, 0), 0) AS amount_recall
FROM depths JOIN queue ON k = {parts/exact_k}
