-- Current and previous month amounts per institution and account for the data's last month.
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
), t AS (
  SELECT *, list_transform(f, lambda x: trim(replace(x, ',', '.'), ' ')) AS g FROM d
), p AS (
  SELECT delivery_id, line_no, period, institution_id, origin, f[1] AS account_id,
    list_transform([g[2], g[3], g[4], g[5]], lambda x:
      CASE WHEN regexp_full_match(x, '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})')
           THEN TRY_CAST(TRY_CAST(x AS DECIMAL(20, 2)) * 1000000 AS DECIMAL(26, 2)) END) AS a
  FROM t
), ledger AS (
SELECT delivery_id, line_no, period, institution_id, account_id, origin,
  CASE WHEN origin IN ('C1', 'C2') THEN 0::DECIMAL(26, 2) ELSE a[1] END AS amount_local,
  CASE WHEN origin IN ('C1', 'C2') THEN 0::DECIMAL(26, 2) ELSE a[2] END AS amount_indexed,
  CASE WHEN origin IN ('C1', 'C2') THEN 0::DECIMAL(26, 2) ELSE a[3] END AS amount_fx_indexed,
  CASE WHEN origin IN ('C1', 'C2') THEN 0::DECIMAL(26, 2) ELSE a[4] END AS amount_foreign,
  CASE WHEN origin IN ('C1', 'C2') THEN a[1]
       ELSE CAST(a[1] + a[2] + a[3] + a[4] AS DECIMAL(26, 2)) END AS amount
FROM p
), months AS (
  SELECT max(period) AS p FROM (
    SELECT substr(file_path, 12, 4) || '-' || substr(file_path, 16, 2) || '-01' AS period FROM file_delivery
    WHERE regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/((b1|r1|c1|c2)[0-9]{9}\.txt|CHART-ACCOUNTS\.TXT|instructions/ROSTER\.TXT)')
    UNION ALL
    SELECT substr(file_path, 23, 4) || '-' || substr(file_path, 27, 2) || '-01' FROM file_delivery
    WHERE regexp_full_match(file_path, 'catalog/BUSINESS_LINE_[0-9]{4}(0[1-9]|1[0-2])\.txt')
    UNION ALL
    SELECT substr(file_path, 17, 4) || '-' || substr(file_path, 21, 2) || '-01' FROM file_delivery
    WHERE regexp_full_match(file_path, 'catalog/PRODUCT_[0-9]{4}(0[1-9]|1[0-2])\.txt'))
), pq AS (SELECT p, strftime(CAST(p AS DATE) - INTERVAL 1 MONTH, '%Y-%m-%d') AS q FROM months)
SELECT institution_id, account_id,
       CAST(coalesce(sum(amount) FILTER (WHERE period = pq.p), 0) AS DECIMAL(26, 2)) AS amount_cur,
       CAST(coalesce(sum(amount) FILTER (WHERE period = pq.q), 0) AS DECIMAL(26, 2)) AS amount_prev
FROM ledger, pq WHERE period IN (pq.p, pq.q) GROUP BY institution_id, account_id
