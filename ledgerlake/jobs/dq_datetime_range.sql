-- Deliveries received before the first day after their month or more than 30 days after it.
WITH d AS (
  SELECT delivery_id, file_path, received_at,
    CASE
      WHEN regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/(b1|r1|c1|c2)[0-9]{9}\.txt')
           AND substr(file_path, 12, 6) = substr(file_path, 21, 6) THEN substr(file_path, 12, 4) || '-' || substr(file_path, 16, 2) || '-01'
      WHEN regexp_full_match(file_path, 'statements/[0-9]{4}(0[1-9]|1[0-2])/(CHART-ACCOUNTS\.TXT|instructions/ROSTER\.TXT)')
        THEN substr(file_path, 12, 4) || '-' || substr(file_path, 16, 2) || '-01'
      WHEN regexp_full_match(file_path, 'catalog/BUSINESS_LINE_[0-9]{4}(0[1-9]|1[0-2])\.txt') THEN substr(file_path, 23, 4) || '-' || substr(file_path, 27, 2) || '-01'
      WHEN regexp_full_match(file_path, 'catalog/PRODUCT_[0-9]{4}(0[1-9]|1[0-2])\.txt') THEN substr(file_path, 17, 4) || '-' || substr(file_path, 21, 2) || '-01'
    END AS period
  FROM file_delivery
), w AS (
  SELECT *, timezone('UTC', CAST(CAST(period AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)) AS lo,
            timezone('UTC', CAST(CAST(period AS DATE) + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP)) AS hi
  FROM d WHERE period IS NOT NULL
)
SELECT delivery_id, file_path, period, received_at, received_at < lo AS early
FROM w WHERE received_at < lo OR received_at > hi
