WITH lines AS (
  SELECT *, max(len(cells)) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS width FROM {parts/csv_cells}
), places AS (
  SELECT *, bool_or(column_no IS NULL) OVER (PARTITION BY file_name) AS incomplete
  FROM {csv_header_resolution} JOIN {parts/csv_fields} USING (field)
), checked AS (
  SELECT file_name, line_no, line_text, field, field_no, cells[column_no] AS cell,
    CASE WHEN incomplete THEN if(line_no = 1 AND column_no IS NULL, 'missing_field', NULL)
         WHEN line_no = 1 OR line_text = '' THEN NULL
         WHEN cells IS NULL THEN 'quoting'
         WHEN len(cells) != width THEN 'field_count'
         WHEN cell = '' OR kind = 'text' THEN NULL
         WHEN kind = 'integer' AND regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS INT) IS NOT NULL
           THEN NULL
         WHEN kind = 'money' AND regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN NULL
         ELSE 'bad_value'
    END AS reason
  FROM lines JOIN places USING (file_name)
)
SELECT file_name, line_no, reason, if(reason IN ('missing_field', 'bad_value'), field, NULL) AS field, line_text
FROM checked WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY field_no) = 1
