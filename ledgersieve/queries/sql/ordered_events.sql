SELECT row_number() OVER (ORDER BY event_time NULLS LAST, event_id) AS position, event_id, event_time
FROM {ingest_transactions}
