-- Reference result of portfolio_claim_premium_ratio, over the cleaned-table CTEs.
SELECT * FROM (SELECT c.t AS total_claim_amount, p.t AS total_premium,
  CASE WHEN p.t > 0 THEN CAST(c.t AS DOUBLE) / CAST(p.t AS DOUBLE) END AS claim_premium_ratio
  FROM (SELECT CAST(sum(claim_amount) AS DECIMAL(22,2)) AS t FROM fact_claims) c,
       (SELECT CAST(sum(premium_amount_clean) AS DECIMAL(20,2)) AS t FROM silver_policies) p)
