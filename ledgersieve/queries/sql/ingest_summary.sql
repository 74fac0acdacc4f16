SELECT count(*) AS n, avg(label) AS fraud_rate, min(event_time) AS first_time, max(event_time) AS last_time,
  n - count(amount) AS miss_amount, n - count(entity_orig) AS miss_entity_orig,
  n - count(entity_dest) AS miss_entity_dest
FROM {ingest_transactions}
