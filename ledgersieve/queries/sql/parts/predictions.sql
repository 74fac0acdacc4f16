SELECT 'logistic' AS model, 'valid' AS split, * FROM logit_preds_valid
UNION ALL BY NAME SELECT 'logistic' AS model, 'test' AS split, * FROM logit_preds_test
UNION ALL BY NAME SELECT 'hgb' AS model, 'valid' AS split, * FROM tree_preds_valid
UNION ALL BY NAME SELECT 'hgb' AS model, 'test' AS split, * FROM tree_preds_test
