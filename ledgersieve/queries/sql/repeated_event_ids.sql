SELECT event_id, count(*) AS copies, count(*) FILTER (label = 1) AS frauds, count(*) FILTER (label = 0) AS non_frauds,
  copies - count(label) AS unlabelled, frauds > 0 AND non_frauds > 0 AS label_conflict
FROM {ingest_transactions} GROUP BY event_id HAVING copies > 1
