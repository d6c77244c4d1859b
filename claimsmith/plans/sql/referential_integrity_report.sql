-- Reference result of referential_integrity_report, over the cleaned-table CTEs.
SELECT * FROM (SELECT 'claims_without_policy' AS metric, count(*) AS value FROM silver_claims c
    WHERE NOT EXISTS (SELECT 1 FROM silver_policies p WHERE p.policy_id = c.policy_id)
  UNION ALL SELECT 'claims_without_customer', count(*) FROM silver_claims c JOIN silver_policies p ON c.policy_id = p.policy_id
    WHERE NOT EXISTS (SELECT 1 FROM silver_customers u WHERE u.customer_id = p.customer_id)
  UNION ALL SELECT 'policies_without_customer', count(*) FROM silver_policies p
    WHERE NOT EXISTS (SELECT 1 FROM silver_customers u WHERE u.customer_id = p.customer_id)
  UNION ALL SELECT 'claims_before_policy', count(*) FROM silver_claims c JOIN silver_policies p ON c.policy_id = p.policy_id
    WHERE p.file_time > c.file_time)
