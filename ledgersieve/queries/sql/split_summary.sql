WITH timed AS {ingest_transactions}
SELECT name, count(split) AS n, coalesce(avg(label), 0) AS fraud_rate, min(event_time) AS tmin, max(event_time) AS tmax
FROM (VALUES ('train'), ('valid'), ('test')) AS names(name) LEFT JOIN {parts/split_rows} ON split = name
GROUP BY name
