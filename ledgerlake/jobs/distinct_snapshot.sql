-- Chart lines collapsed to distinct (period, account_id, name) with the number of lines.
WITH d AS (
  SELECT delivery_id, file_path, received_at,
    CASE
      WHEN regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/(b1|r1|c1|c2)[0-9]{9}\.txt')
           AND substr(file_path, 12, 6) = substr(file_path, 21, 6) THEN substr(file_path, 19, 2)
      WHEN regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/CHART-ACCOUNTS\.TXT') THEN 'chart'
      WHEN regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/instructions/ROSTER\.TXT') THEN 'roster'
      WHEN regexp_full_match(file_path, 'catalog/BUSINESS_LINE_[0-9]{4}(0[1-9]|1[0-2])\.txt') THEN 'business_line'
      WHEN regexp_full_match(file_path, 'catalog/PRODUCT_[0-9]{4}(0[1-9]|1[0-2])\.txt') THEN 'product'
    END AS kind
  FROM file_delivery
), cf AS (
  SELECT file_path, any_value(kind) AS kind,
         arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id,
         CASE WHEN any_value(kind) = 'business_line' THEN substr(file_path, 23, 4) || '-' || substr(file_path, 27, 2) || '-01'
              WHEN any_value(kind) = 'product' THEN substr(file_path, 17, 4) || '-' || substr(file_path, 21, 2) || '-01'
              ELSE substr(file_path, 12, 4) || '-' || substr(file_path, 16, 2) || '-01' END AS period,
         CASE WHEN any_value(kind) IN ('b1', 'r1', 'c1', 'c2') THEN substr(file_path, 27, 3) END AS institution_id
  FROM d WHERE kind IS NOT NULL GROUP BY file_path
), c AS (
  SELECT cf.period, string_split(CASE WHEN suffix(l.line, chr(13)) THEN substr(l.line, 1, length(l.line) - 1) ELSE l.line END, chr(9)) AS f
  FROM chart_line l JOIN cf USING (delivery_id) WHERE cf.kind = 'chart' AND CASE WHEN suffix(l.line, chr(13)) THEN substr(l.line, 1, length(l.line) - 1) ELSE l.line END <> ''
)
SELECT period, f[3] AS account_id, f[4] AS name, count(*) AS count FROM c GROUP BY ALL
