-- An alert may carry any qualifying score of its transaction. Copies normally have the same one.
SELECT event_id, event_time, max(s_raw) AS s_raw, threshold
FROM (SELECT *, {parts/valid_threshold} AS threshold FROM tree_preds_test) WHERE s_raw >= threshold GROUP BY ALL
