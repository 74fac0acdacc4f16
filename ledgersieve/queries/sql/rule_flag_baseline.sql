SELECT scope, event_type, unnest({parts/outcome}), (20 * c.tp - c.fp)::DOUBLE AS savings
FROM (
  SELECT if(grouping(type) = 1, 'all', 'type') AS scope, type AS event_type, {parts/confusion} AS c
  FROM (SELECT type, is_fraud AS y_true, coalesce(is_flagged_fraud = 1, false) AS flag FROM raw_txns)
  WHERE y_true IS NOT NULL GROUP BY ROLLUP (type))
