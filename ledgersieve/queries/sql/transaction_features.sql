SELECT event_id, event_time, unnest({parts/transaction_features}) FROM {ingest_transactions}
