SELECT * EXCLUDE (received_at) FROM {parts/messages}
