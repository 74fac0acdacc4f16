SELECT event_id, message_id, received_at, label,
  first_value(label) OVER (PARTITION BY event_id ORDER BY received_at, message_id) AS first_label
FROM {parts/messages}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, message_id DESC) = 1
