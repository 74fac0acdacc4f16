-- The canonical event of a raw row.
struct_pack(
  event_id := {parts/event_id}, step := step::INT, event_type := type, amount := amount,
  entity_orig := name_orig, entity_dest := name_dest,
  oldbalance_orig := oldbalance_org, newbalance_orig := newbalance_org,
  oldbalance_dest := oldbalance_dest, newbalance_dest := newbalance_dest,
  label := is_fraud::INT, is_flagged_fraud := is_flagged_fraud::INT, event_time := {parts/event_time})
