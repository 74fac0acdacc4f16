SELECT unnest({parts/event}) FROM raw_txns
