SELECT * EXCLUDE (message_id, received_at) FROM txn_deliveries
