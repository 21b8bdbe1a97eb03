-- Statement paths per month and family: on time (first delivery by the 20th day after month end), late, re-sent.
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
), p AS (
  SELECT d.file_path, cf.period, cf.kind AS family, min(d.received_at) AS first_received,
         max(d.received_at) AS last_received, count(*) AS n
  FROM d JOIN cf USING (file_path) WHERE cf.kind IN ('b1', 'r1', 'c1', 'c2')
  GROUP BY d.file_path, cf.period, cf.kind
)
SELECT period, family, count(*) AS files,
       count(*) FILTER (WHERE first_received <= timezone('UTC', CAST(CAST(period AS DATE) + INTERVAL 1 MONTH + INTERVAL 20 DAY AS TIMESTAMP))) AS on_time,
       count(*) FILTER (WHERE NOT (first_received <= timezone('UTC', CAST(CAST(period AS DATE) + INTERVAL 1 MONTH + INTERVAL 20 DAY AS TIMESTAMP)))) AS late,
       count(*) FILTER (WHERE n > 1) AS resent, max(last_received) AS last_received
FROM p GROUP BY period, family
