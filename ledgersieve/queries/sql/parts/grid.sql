-- Confusion counts c at the thresholds of each "series" in the relation "tuning": its score quantiles
-- at point / 2000 and, with a null point, both infinities.
WITH sorted AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY score) - 1 AS place FROM tuning
), points AS (
  SELECT series, unnest(range(2001)) AS point, count(*) - 1 AS last_place FROM tuning GROUP BY series
), thresholds AS (
  SELECT p.series, point, low.score + (high.score - low.score) * (point * last_place % 2000 / 2000) AS threshold
  FROM points p
  JOIN sorted low ON low.series = p.series AND low.place = point * last_place // 2000
  JOIN sorted high ON high.series = p.series AND high.place = (point * last_place + 1999) // 2000
  UNION ALL
  SELECT series, NULL, unnest(['-inf', 'inf'])::DOUBLE FROM tuning GROUP BY series
)
SELECT series, point, threshold, {parts/confusion} AS c
FROM (SELECT *, score >= threshold AS flag FROM thresholds JOIN tuning USING (series)) GROUP BY ALL
