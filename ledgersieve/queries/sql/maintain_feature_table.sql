-- The model table of the transactions after the whole feed is merged into them at once.
WITH stored AS {ingest_transactions}, latest AS (
  FROM {parts/messages} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, message_id DESC) = 1
), merged AS (
  SELECT stored.* REPLACE (
    if(latest.event_id IS NULL, stored.label, latest.label) AS label,
    if(latest.event_id IS NULL, stored.is_flagged_fraud, latest.is_flagged_fraud) AS is_flagged_fraud
  )
  FROM stored LEFT JOIN latest ON stored.event_id = latest.event_id
  UNION ALL BY NAME
  FROM latest ANTI JOIN stored USING (event_id)
), raw_txns AS (
  SELECT step, event_type AS type, amount, entity_orig AS name_orig, oldbalance_orig AS oldbalance_org,
    newbalance_orig AS newbalance_org, entity_dest AS name_dest, oldbalance_dest, newbalance_dest,
    label AS is_fraud, is_flagged_fraud
  FROM merged
)
FROM {build_feature_table}
