-- Reference result of late_policy_claims, over the cleaned-table CTEs.
SELECT * FROM (WITH waits AS (SELECT CAST(date_trunc('month', c.file_time AT TIME ZONE 'UTC') AS DATE) AS landing_month,
    CASE WHEN p.file_time > c.file_time THEN (epoch_us(p.file_time) - epoch_us(c.file_time)) / 86400000000 END AS days
  FROM silver_claims c LEFT JOIN silver_policies p ON p.policy_id = c.policy_id)
  SELECT landing_month, count(*) AS claims, count(days) AS late_claims, quantile_disc(days, 0.5) AS median_wait_days,
    quantile_disc(days, 0.95) AS p95_wait_days, max(days) AS max_wait_days
  FROM waits GROUP BY landing_month)
