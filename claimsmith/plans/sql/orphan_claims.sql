-- Reference result of orphan_claims, over the cleaned-table CTEs.
SELECT * FROM (SELECT claim_id, policy_id, claim_amount_clean, claim_status FROM silver_claims c
  WHERE NOT EXISTS (SELECT 1 FROM silver_policies p WHERE p.policy_id = c.policy_id))
