-- Data lines of current statement files: not empty, not equal to the file's first line.
WITH cf AS (
  SELECT file_path, arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id
  FROM file_delivery
  WHERE regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/(b1|r1|c1|c2)[0-9]{9}\.txt')
    AND substr(file_path, 12, 6) = substr(file_path, 21, 6)
  GROUP BY file_path
), l AS (
  SELECT s.delivery_id, s.line_no,
         CASE WHEN suffix(s.line, chr(13)) THEN substr(s.line, 1, length(s.line) - 1) ELSE s.line END AS line
  FROM statement_line s JOIN cf USING (delivery_id)
), h AS (
  SELECT delivery_id, arg_min(line, line_no) AS first_line FROM l GROUP BY delivery_id
)
SELECT l.delivery_id, l.line_no, l.line
FROM l JOIN h USING (delivery_id)
WHERE l.line <> h.first_line AND l.line <> ''
