SELECT split, score AS threshold, tp, fp, tp / (tp + fp) AS precision, if(frauds = 0, 1, tp / frauds) AS recall
FROM {parts/levels} WHERE score_col = 's_raw'
UNION ALL
SELECT unnest(['valid', 'test']), 'inf'::DOUBLE, 0, 0, 1, 0
