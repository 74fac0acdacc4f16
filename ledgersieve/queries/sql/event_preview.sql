SELECT * EXCLUDE (label, is_flagged_fraud) FROM {ingest_transactions} ORDER BY event_time NULLS LAST, event_id LIMIT 5
