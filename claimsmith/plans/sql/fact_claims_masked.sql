-- Reference result of fact_claims_masked, over the cleaned-table CTEs.
SELECT * FROM (SELECT claim_id, policy_id, customer_id, claim_amount, claim_status, claim_date, premium_amount, policy_status, risk_category,
  CASE WHEN customer_name IS NULL THEN NULL ELSE substr(customer_name, 1, 1) || repeat('*', CAST(greatest(length(customer_name) - 1, 0) AS BIGINT)) END AS customer_name, CASE WHEN city IS NULL THEN NULL ELSE substr(city, 1, 1) || repeat('*', CAST(greatest(length(city) - 1, 0) AS BIGINT)) END AS city, customer_state, claim_year, claim_month, claim_quarter, claim_dayofweek FROM fact_claims)
