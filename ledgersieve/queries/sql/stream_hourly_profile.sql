SELECT event_time, count(*) AS n, avg(label) AS fraud_rate, n - count(amount) AS miss_amount,
  n - count(entity_orig) AS miss_entity_orig, n - count(entity_dest) AS miss_entity_dest,
  max(epoch(received_at - event_time)) AS max_delay_s
FROM {parts/messages} GROUP BY event_time
