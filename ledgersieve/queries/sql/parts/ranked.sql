-- Every score with its review rank and the size of its table.
SELECT *, count(*) OVER series AS n,
  row_number() OVER (series ORDER BY score DESC, event_time, event_id, y_true, amount NULLS LAST) AS rank
FROM {parts/scores} WINDOW series AS (PARTITION BY model, score_col, split)
