WITH stored AS {ingest_transactions}, winners AS (
  SELECT * FROM {parts/messages}
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT event_id, event_time, amount, label, is_flagged_fraud, 'kept' AS change
FROM stored ANTI JOIN winners USING (event_id)
UNION ALL
SELECT event_id, s.event_time, s.amount, w.label, w.is_flagged_fraud,
  if(s.label IS DISTINCT FROM w.label OR s.is_flagged_fraud IS DISTINCT FROM w.is_flagged_fraud, 'updated', 'kept')
FROM stored s JOIN winners w USING (event_id)
UNION ALL
SELECT event_id, event_time, amount, label, is_flagged_fraud, 'inserted'
FROM winners ANTI JOIN stored USING (event_id)
