-- Reference result of kpi_claims_by_status_mv, over the cleaned-table CTEs.
SELECT * FROM (SELECT claim_status, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claim_amount, count(claim_id) AS total_claims,
  CAST(round(avg(claim_amount), 6) AS DECIMAL(16,6)) AS avg_claim_amount, CAST(round(CAST(round(avg(claim_amount), 6) AS DECIMAL(16,6)), 2) AS DECIMAL(13,2)) AS avg_claim_amount_rounded
  FROM fact_claims GROUP BY claim_status ORDER BY total_claim_amount DESC)
