WITH headers AS (
  SELECT file_name, trim(unnest(cells), ' ') AS header_name, generate_subscripts(cells, 1)::INT AS column_no
  FROM {parts/csv_cells} WHERE line_no = 1
), wanted AS (
  SELECT file_name, unnest((SELECT list(field) FROM {parts/csv_fields})) AS field FROM csv_lines WHERE line_no = 1
)
SELECT wanted.file_name, field, header_name, column_no
FROM wanted JOIN {parts/csv_fields} USING (field)
LEFT JOIN headers ON headers.file_name = wanted.file_name AND list_contains(spellings, lower(header_name))
QUALIFY row_number() OVER (
  PARTITION BY wanted.file_name, field ORDER BY list_position(spellings, lower(header_name)), column_no) = 1
