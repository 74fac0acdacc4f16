-- The relation "prepared", with one column per feature again.
SELECT * EXCLUDE (row_no) FROM prepared
PIVOT (max(value) FOR feature IN (
  'amount', 'orig_cnt_24h', 'pair_cnt_24h', 'account_age_days', 'device_changes_30d',
  'pin_failures_24h', 'is_new_payee', 'distance_km', 'extract_version', 'sim_age_days'))
