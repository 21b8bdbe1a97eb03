-- Every amount field of every statement data line as an exact amount.
WITH cf AS (
  SELECT file_path, arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id
  FROM file_delivery
  WHERE regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/(b1|r1|c1|c2)[0-9]{9}\.txt')
    AND substr(file_path, 12, 6) = substr(file_path, 21, 6)
  GROUP BY file_path
), l AS (
  SELECT s.delivery_id, s.line_no, cf.file_path,
         CASE WHEN suffix(s.line, chr(13)) THEN substr(s.line, 1, length(s.line) - 1) ELSE s.line END AS line
  FROM statement_line s JOIN cf USING (delivery_id)
), h AS (
  SELECT delivery_id, arg_min(line, line_no) AS first_line FROM l GROUP BY delivery_id
), d AS (
  SELECT l.delivery_id, l.line_no,
         substr(l.file_path, 12, 4) || '-' || substr(l.file_path, 16, 2) || '-01' AS period,
         substr(l.file_path, 27, 3) AS institution_id,
         upper(substr(l.file_path, 19, 2)) AS origin,
         string_split(l.line, chr(9)) AS f
  FROM l JOIN h USING (delivery_id)
  WHERE l.line <> h.first_line AND l.line <> ''
), fields AS (
  SELECT delivery_id, line_no, 'amount_local_text' AS field, f[2] AS amount_text FROM d WHERE origin IN ('B1', 'R1')
  UNION ALL SELECT delivery_id, line_no, 'amount_indexed_text', f[3] FROM d WHERE origin IN ('B1', 'R1')
  UNION ALL SELECT delivery_id, line_no, 'amount_fx_indexed_text', f[4] FROM d WHERE origin IN ('B1', 'R1')
  UNION ALL SELECT delivery_id, line_no, 'amount_foreign_text', f[5] FROM d WHERE origin IN ('B1', 'R1')
  UNION ALL SELECT delivery_id, line_no, 'amount_text', f[2] FROM d WHERE origin IN ('C1', 'C2')
)
SELECT delivery_id, line_no, field, amount_text, CASE WHEN regexp_full_match(trim(replace(amount_text, ',', '.'), ' '), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(TRY_CAST(trim(replace(amount_text, ',', '.'), ' ') AS DECIMAL(20, 2)) * 1000000 AS DECIMAL(26, 2)) END AS amount FROM fields
