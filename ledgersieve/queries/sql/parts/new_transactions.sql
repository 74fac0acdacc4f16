SELECT * EXCLUDE (message_id, received_at, is_fraud, is_flagged_fraud) FROM txn_deliveries WHERE step IS NOT NULL
EXCEPT
SELECT * EXCLUDE (is_fraud, is_flagged_fraud) FROM raw_txns
