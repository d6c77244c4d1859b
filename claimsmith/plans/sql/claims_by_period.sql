-- Reference result of claims_by_period, over the cleaned-table CTEs.
SELECT * FROM (SELECT claim_year, claim_quarter, count(*) AS claims, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claim_amount,
  count(*) FILTER (WHERE claim_status = 'SETTLED') AS settled_claims FROM fact_claims GROUP BY claim_year, claim_quarter)
