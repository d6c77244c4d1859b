-- Reference result of dim_policy, over the cleaned-table CTEs.
SELECT * FROM (SELECT policy_id, customer_id, premium_amount_clean, status, last_updated_clean, now() AS ingestion_timestamp FROM silver_policies)
