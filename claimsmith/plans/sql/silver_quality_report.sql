-- Reference result of silver_quality_report, over the cleaned-table CTEs.
SELECT * FROM (SELECT table_name, rule, CAST(n - failed AS BIGINT) AS passed, CAST(failed AS BIGINT) AS failed FROM (
  SELECT 'claims' AS table_name, 'valid_claim_id' AS rule, count(*) AS n, count(*) FILTER (WHERE claim_id IS NULL) AS failed FROM silver_claims
  UNION ALL SELECT 'claims', 'valid_policy_id', count(*), count(*) FILTER (WHERE policy_id IS NULL) FROM silver_claims
  UNION ALL SELECT 'claims', 'valid_claim_amount', count(*), count(*) FILTER (WHERE NOT COALESCE(claim_amount_clean >= 0, false)) FROM silver_claims
  UNION ALL SELECT 'customers', 'valid_customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM silver_customers
  UNION ALL SELECT 'customers', 'valid_name', count(*), count(*) FILTER (WHERE name_clean IS NULL) FROM silver_customers
  UNION ALL SELECT 'fnol', 'valid_event_id', count(*), count(*) FILTER (WHERE event_id IS NULL) FROM silver_fnol
  UNION ALL SELECT 'fnol', 'valid_event_time', count(*), count(*) FILTER (WHERE event_time_clean IS NULL) FROM silver_fnol
  UNION ALL SELECT 'payments', 'valid_payment_id', count(*), count(*) FILTER (WHERE payment_id IS NULL) FROM silver_payments
  UNION ALL SELECT 'payments', 'valid_amount', count(*), count(*) FILTER (WHERE NOT COALESCE(amount_clean >= 0, false)) FROM silver_payments
  UNION ALL SELECT 'policies', 'valid_policy_id', count(*), count(*) FILTER (WHERE policy_id IS NULL) FROM silver_policies
  UNION ALL SELECT 'policies', 'valid_customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM silver_policies
  UNION ALL SELECT 'policies', 'valid_premium', count(*), count(*) FILTER (WHERE NOT COALESCE(premium_amount_clean >= 0, false)) FROM silver_policies
  UNION ALL SELECT 'vehicles', 'valid_vehicle_id', count(*), count(*) FILTER (WHERE vehicle_id IS NULL) FROM silver_vehicles
  UNION ALL SELECT 'vehicles', 'valid_year', count(*), count(*) FILTER (WHERE NOT COALESCE(year_clean IS NULL OR year_clean BETWEEN 1900 AND 2030, false)) FROM silver_vehicles))
