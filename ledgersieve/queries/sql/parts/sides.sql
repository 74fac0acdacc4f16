SELECT 'orig' AS side, name_orig AS account, step::INT AS step, amount FROM raw_txns
UNION ALL
SELECT 'dest', name_dest, step::INT, amount FROM raw_txns
