-- Each line with its unquoted cells, which are null if its quoting is broken.
SELECT *,
  CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*') THEN
    [CASE WHEN cell[1] = '"' THEN replace(cell[2:-3], '""', '"') ELSE cell[1:length(cell) - 1] END
     FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*)?,')]
  END AS cells
FROM csv_lines
