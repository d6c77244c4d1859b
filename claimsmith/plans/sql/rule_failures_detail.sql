-- Reference result of rule_failures_detail, over the cleaned-table CTEs.
SELECT * FROM (SELECT 'claims' AS table_name, 'valid_claim_amount' AS rule, claim_id AS record_key FROM silver_claims WHERE NOT COALESCE(claim_amount_clean >= 0, false)
  UNION ALL SELECT 'fnol', 'valid_event_time', event_id FROM silver_fnol WHERE event_time_clean IS NULL
  UNION ALL SELECT 'payments', 'valid_amount', payment_id FROM silver_payments WHERE NOT COALESCE(amount_clean >= 0, false)
  UNION ALL SELECT 'policies', 'valid_premium', policy_id FROM silver_policies WHERE NOT COALESCE(premium_amount_clean >= 0, false)
  UNION ALL SELECT 'vehicles', 'valid_year', vehicle_id FROM silver_vehicles WHERE NOT COALESCE(year_clean IS NULL OR year_clean BETWEEN 1900 AND 2030, false))
