-- Profile of each business-line feed column per month.
WITH cf AS (
  SELECT file_path, arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id,
    CASE
      WHEN regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/CHART-ACCOUNTS\.TXT') THEN 'chart'
      WHEN regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/instructions/ROSTER\.TXT') THEN 'roster'
      WHEN regexp_full_match(file_path, 'catalog/BUSINESS_LINE_[0-9]{4}(0[1-9]|1[0-2])\.txt') THEN 'business_line'
      WHEN regexp_full_match(file_path, 'catalog/PRODUCT_[0-9]{4}(0[1-9]|1[0-2])\.txt') THEN 'product'
    END AS kind,
    CASE
      WHEN file_path LIKE 'statements/%' THEN substr(file_path, 12, 4) || '-' || substr(file_path, 16, 2) || '-01'
      WHEN file_path LIKE 'catalog/BUSINESS_LINE_%' THEN substr(file_path, 23, 4) || '-' || substr(file_path, 27, 2) || '-01'
      WHEN file_path LIKE 'catalog/PRODUCT_%' THEN substr(file_path, 17, 4) || '-' || substr(file_path, 21, 2) || '-01'
    END AS period
  FROM file_delivery GROUP BY file_path
), cat AS (
  SELECT l.delivery_id, l.line_no, cf.kind, cf.period,
         CASE WHEN suffix(l.line, chr(13)) THEN substr(l.line, 1, length(l.line) - 1) ELSE l.line END AS line
  FROM (SELECT * FROM catalog_line UNION ALL SELECT * FROM chart_line) l JOIN cf USING (delivery_id)
  WHERE cf.kind IS NOT NULL
), feed AS (
  SELECT period, string_split(line, ';')[1] AS business_line_id, string_split(line, ';')[2] AS name
  FROM cat WHERE kind = 'business_line' AND line <> ''
), cols AS (
  SELECT period, 'business_line_id' AS column_name, business_line_id AS v FROM feed
  UNION ALL SELECT period, 'name', name FROM feed
)
SELECT period, column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(DISTINCT v) AS distinct_values,
       min(v) AS min_value, max(v) AS max_value, CAST(min(length(v)) AS INTEGER) AS min_length, CAST(max(length(v)) AS INTEGER) AS max_length
FROM cols GROUP BY period, column_name
