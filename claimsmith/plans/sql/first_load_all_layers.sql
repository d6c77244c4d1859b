-- Reference result of first_load_all_layers, over the cleaned-table CTEs.
SELECT * FROM (SELECT 'silver_claims' AS dataset, CAST((SELECT count(*) FROM silver_claims) AS BIGINT) AS rows
  UNION ALL SELECT 'silver_customers' AS dataset, CAST((SELECT count(*) FROM silver_customers) AS BIGINT) AS rows
  UNION ALL SELECT 'silver_fnol' AS dataset, CAST((SELECT count(*) FROM silver_fnol) AS BIGINT) AS rows
  UNION ALL SELECT 'silver_payments' AS dataset, CAST((SELECT count(*) FROM silver_payments) AS BIGINT) AS rows
  UNION ALL SELECT 'silver_policies' AS dataset, CAST((SELECT count(*) FROM silver_policies) AS BIGINT) AS rows
  UNION ALL SELECT 'silver_vehicles' AS dataset, CAST((SELECT count(*) FROM silver_vehicles) AS BIGINT) AS rows
  UNION ALL SELECT 'dim_customer' AS dataset, CAST((SELECT count(*) FROM silver_customers) AS BIGINT) AS rows
  UNION ALL SELECT 'dim_policy' AS dataset, CAST((SELECT count(*) FROM silver_policies) AS BIGINT) AS rows
  UNION ALL SELECT 'dim_vehicle' AS dataset, CAST((SELECT count(*) FROM silver_vehicles) AS BIGINT) AS rows
  UNION ALL SELECT 'fact_claims' AS dataset, CAST((SELECT count(*) FROM fact_claims) AS BIGINT) AS rows
  UNION ALL SELECT 'gold_base_mv' AS dataset, CAST((SELECT count(*) FROM fact_claims) AS BIGINT) AS rows
  UNION ALL SELECT 'kpi_claims_by_status_mv' AS dataset, CAST((SELECT count(DISTINCT claim_status) FROM fact_claims) AS BIGINT) AS rows
  UNION ALL SELECT 'kpi_customers_by_state_mv' AS dataset, CAST((SELECT count(*) FROM (SELECT DISTINCT customer_state FROM fact_claims)) AS BIGINT) AS rows
  UNION ALL SELECT 'kpi_policy_status_summary_mv' AS dataset, CAST((SELECT count(*) FROM (SELECT DISTINCT policy_status FROM fact_claims)) AS BIGINT) AS rows
  UNION ALL SELECT 'kpi_premium_by_risk_category_mv' AS dataset, CAST((SELECT count(*) FROM (SELECT DISTINCT risk_category FROM fact_claims)) AS BIGINT) AS rows
  UNION ALL SELECT 'high_claim_outliers_mv' AS dataset, CAST((SELECT count(*) FROM fact_claims WHERE claim_amount IS NOT NULL) AS BIGINT) AS rows
  UNION ALL SELECT 'repeat_claims_mv' AS dataset, CAST((SELECT count(*) FROM (SELECT customer_id FROM fact_claims GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS rows
  UNION ALL SELECT 'policy_kpi_mv' AS dataset, CAST((SELECT count(DISTINCT policy_id) FROM fact_claims) AS BIGINT) AS rows
  UNION ALL SELECT 'settlement_rate_kpi_mv' AS dataset, CAST((SELECT 3) AS BIGINT) AS rows
  UNION ALL SELECT 'high_risk_customers_kpi_mv' AS dataset, CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, customer_state FROM fact_claims WHERE risk_category = 'HIGH')) AS BIGINT) AS rows
  UNION ALL SELECT 'gold_customer_history_scd2' AS dataset, CAST((SELECT count(*) FROM silver_customers) AS BIGINT) AS rows
  UNION ALL SELECT 'gold_customer_masked' AS dataset, CAST((SELECT count(*) FROM silver_customers) AS BIGINT) AS rows)
