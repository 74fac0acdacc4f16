-- Each archived event is joined to its own past. A stored row may match any event with its id and step.
WITH keyed AS (
  SELECT event_id, step, amount, unnest(['orig', 'dest', 'pair']) AS side,
    unnest([[entity_orig], [entity_dest], [entity_orig, entity_dest]]) AS key
  FROM archive_events
), events AS (
  SELECT event_id, step, side, key, count(*) AS copies,
    (step IS NOT NULL AND event_id = min(event_id) OVER (PARTITION BY side, key, step))::INT AS firsts
  FROM keyed GROUP BY event_id, step, side, key
), history AS (
  SELECT now.*,
    count(past.side) FILTER (now.step IS NULL OR now.step - past.step <= 1) AS cnt_1h,
    count(past.side) FILTER (now.step IS NULL OR now.step - past.step <= 6) AS cnt_6h,
    count(past.side) FILTER (now.step IS NULL OR now.step - past.step <= 24) AS cnt_24h,
    coalesce(sum(past.amount) FILTER (now.step IS NULL OR now.step - past.step <= 24), 0) AS amt_sum_24h,
    coalesce(3600e0 * min(now.step - past.step), -1) AS time_since_last_s
  FROM events now
  LEFT JOIN keyed past ON past.side = now.side AND past.key IS NOT DISTINCT FROM now.key
    AND (past.step < now.step OR (now.step IS NULL AND past.step IS NULL))
  GROUP BY ALL
), expected AS (
  SELECT event_id, step, side || '_' || feature AS finding, feature, sum(copies) AS copies, sum(firsts) AS firsts,
    list(wanted) AS allowed, list(wanted) FILTER (firsts = 1) AS allowed_first
  FROM (UNPIVOT history ON COLUMNS('^(cnt|amt|time)_') INTO NAME feature VALUE wanted)
  GROUP BY ALL
), stored AS (
  FROM archive_features UNPIVOT INCLUDE NULLS (value FOR finding IN (COLUMNS('^(orig|dest|pair)_')))
), tallies AS (
  SELECT stored.event_id, stored.step, stored.finding, feature, copies, firsts, count(*) AS n,
    count(*) FILTER (list_min([abs(value - wanted) FOR wanted IN allowed]) <= 1e-4) AS matching,
    count(*) FILTER (list_contains(allowed_first, value)) AS gaps,
    count(*) FILTER (value = if(stored.step IS NULL, -1, 0)) AS zeros
  FROM stored JOIN expected ON stored.event_id = expected.event_id AND stored.step IS NOT DISTINCT FROM expected.step
    AND stored.finding = expected.finding
  GROUP BY ALL
), findings AS (
  SELECT event_id, step, finding, if(feature != 'time_since_last_s', n - matching,
    n - gaps - zeros + least(gaps + zeros, copies) - least(gaps, firsts) - least(zeros, copies - firsts)) AS n
  FROM tallies
  UNION ALL
  SELECT event_id, step, if(sum(sign) > 0, 'surplus_row', 'missing_row'), abs(sum(sign))
  FROM (SELECT event_id, step, 1 AS sign FROM archive_features UNION ALL SELECT event_id, step, -1 FROM archive_events)
  GROUP BY event_id, step
)
SELECT event_id, step, finding, n::BIGINT AS "rows" FROM findings WHERE n > 0
