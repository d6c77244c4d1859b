-- Reference result of rerun_without_new_files, over the cleaned-table CTEs.
SELECT * FROM (SELECT 'silver_claims' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'silver_customers' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'silver_fnol' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'silver_payments' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'silver_policies' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'silver_vehicles' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'dim_customer' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'dim_policy' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'dim_vehicle' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'fact_claims' AS dataset, CAST(0 AS BIGINT) AS rows_added
  UNION ALL SELECT 'gold_customer_history_scd2' AS dataset, CAST(0 AS BIGINT) AS rows_added)
