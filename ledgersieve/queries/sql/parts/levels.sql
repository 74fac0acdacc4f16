-- Totals at and above each distinct score.
SELECT model, score_col, split, score, sum(y_true) AS hits, (sum(hits) OVER above)::BIGINT AS tp,
  (sum(count(*) - hits) OVER above)::BIGINT AS fp, sum(hits) OVER series AS frauds
FROM {parts/scores} GROUP BY model, score_col, split, score
WINDOW series AS (PARTITION BY model, score_col, split), above AS (series ORDER BY score DESC)
