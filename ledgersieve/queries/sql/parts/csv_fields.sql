-- The eleven fields in table order, with their kind and accepted spellings, preferred first.
SELECT * FROM (VALUES
  (1, 'step', 'integer', ['step']),
  (2, 'type', 'text', ['type']),
  (3, 'amount', 'money', ['amount']),
  (4, 'name_orig', 'text', ['nameorig', 'name_orig']),
  (5, 'oldbalance_org', 'money', ['oldbalanceorg', 'oldbalanceorig', 'oldbalance_org']),
  (6, 'newbalance_org', 'money', ['newbalanceorig', 'newbalance_org']),
  (7, 'name_dest', 'text', ['namedest', 'name_dest']),
  (8, 'oldbalance_dest', 'money', ['oldbalancedest', 'oldbalance_dest']),
  (9, 'newbalance_dest', 'money', ['newbalancedest', 'newbalance_dest']),
  (10, 'is_fraud', 'integer', ['isfraud', 'is_fraud']),
  (11, 'is_flagged_fraud', 'integer', ['isflaggedfraud', 'is_flagged_fraud'])
) AS fields(field_no, field, kind, spellings)
