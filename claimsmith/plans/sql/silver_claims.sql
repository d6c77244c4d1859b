-- Reference result of silver_claims, over the cleaned-table CTEs.
SELECT * FROM (SELECT claim_id, policy_id, claim_amount_clean, claim_status, claim_date_clean, now() AS ingestion_timestamp FROM silver_claims)
