-- Reference result of high_risk_customers_kpi_mv, over the cleaned-table CTEs.
SELECT * FROM (SELECT customer_id, customer_name, customer_state, risk_category, count(claim_id) AS total_claims,
  CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claim_amount, CAST(round(avg(claim_amount), 6) AS DECIMAL(16,6)) AS avg_claim_amount, CAST(round(CAST(round(avg(claim_amount), 6) AS DECIMAL(16,6)), 2) AS DECIMAL(13,2)) AS avg_claim_amount_rounded
  FROM fact_claims WHERE risk_category = 'HIGH' GROUP BY customer_id, customer_name, customer_state, risk_category ORDER BY total_claim_amount DESC)
