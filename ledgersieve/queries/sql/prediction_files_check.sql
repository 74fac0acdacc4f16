SELECT model, split, count(*) AS n, sum(y_true)::BIGINT AS frauds, count(DISTINCT event_id) AS distinct_ids,
  min(event_time) AS tmin, max(event_time) AS tmax, count(DISTINCT event_id) FILTER (models = 1) AS unmatched_ids,
  max(if(split = 'valid', tmax, NULL)) OVER own >= min(if(split = 'test', tmin, NULL)) OVER own AS splits_overlap
FROM (SELECT *, count(DISTINCT model) OVER (PARTITION BY split, event_id) AS models FROM {parts/predictions})
GROUP BY model, split WINDOW own AS (PARTITION BY model)
