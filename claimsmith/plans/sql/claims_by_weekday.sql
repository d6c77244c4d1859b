-- Reference result of claims_by_weekday, over the cleaned-table CTEs.
SELECT * FROM (SELECT claim_dayofweek, count(*) AS claims, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claim_amount,
  CAST(round(avg(claim_amount), 6) AS DECIMAL(16,6)) AS avg_claim_amount FROM fact_claims GROUP BY claim_dayofweek)
