SELECT DISTINCT message_id, received_at, unnest({parts/event}) FROM txn_deliveries
