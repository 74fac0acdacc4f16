WITH lines AS (
  SELECT map(list(field), list(nullif(cells[column_no], ''))) AS cell
  FROM {parts/csv_cells} JOIN {csv_header_resolution} USING (file_name)
  WHERE line_no > 1 AND line_text != '' AND file_name NOT IN (SELECT file_name FROM {csv_bad_lines})
  GROUP BY file_name, line_no
), typed AS MATERIALIZED (
  SELECT cell['step']::INT AS step, cell['type'] AS type, cell['amount']::DOUBLE AS amount,
    cell['name_orig'] AS name_orig, cell['name_dest'] AS name_dest,
    cell['oldbalance_org']::DOUBLE AS oldbalance_org, cell['newbalance_org']::DOUBLE AS newbalance_org,
    cell['oldbalance_dest']::DOUBLE AS oldbalance_dest, cell['newbalance_dest']::DOUBLE AS newbalance_dest,
    cell['is_fraud']::INT AS is_fraud, cell['is_flagged_fraud']::INT AS is_flagged_fraud
  FROM lines
)
SELECT unnest({parts/event}) FROM typed
