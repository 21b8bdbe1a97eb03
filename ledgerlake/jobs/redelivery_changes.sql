-- Account amounts that changed between consecutive deliveries of a statement path.
WITH paths AS (
  SELECT delivery_id, file_path, received_at FROM file_delivery
  WHERE regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/(b1|r1|c1|c2)[0-9]{9}\.txt')
    AND substr(file_path, 12, 6) = substr(file_path, 21, 6)
), cf AS (
  SELECT delivery_id, file_path, received_at FROM paths
  WHERE file_path IN (SELECT file_path FROM paths GROUP BY file_path HAVING count(*) > 1)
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
), sums AS (
  SELECT delivery_id, account_id, CAST(sum(amount) AS DECIMAL(26, 2)) AS amount FROM ledger GROUP BY delivery_id, account_id
), ordered AS (
  SELECT file_path, delivery_id, lag(delivery_id) OVER (PARTITION BY file_path ORDER BY received_at, delivery_id) AS prev_delivery
  FROM cf
), pairs AS (SELECT * FROM ordered WHERE prev_delivery IS NOT NULL),
new_side AS (SELECT p.file_path, p.delivery_id, s.account_id, s.amount FROM pairs p JOIN sums s ON s.delivery_id = p.delivery_id),
old_side AS (SELECT p.file_path, p.delivery_id, s.account_id, s.amount FROM pairs p JOIN sums s ON s.delivery_id = p.prev_delivery)
SELECT coalesce(n.file_path, o.file_path) AS file_path, coalesce(n.delivery_id, o.delivery_id) AS delivery_id,
       coalesce(n.account_id, o.account_id) AS account_id, o.amount AS old_amount, n.amount AS new_amount,
       CASE WHEN o.file_path IS NULL THEN 'added' WHEN n.file_path IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new_side n FULL OUTER JOIN old_side o
  ON n.file_path = o.file_path AND n.delivery_id = o.delivery_id AND n.account_id IS NOT DISTINCT FROM o.account_id
WHERE o.file_path IS NULL OR n.file_path IS NULL OR n.amount IS DISTINCT FROM o.amount
