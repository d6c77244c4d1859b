-- Reference result of settlement_rate_by_state, over the cleaned-table CTEs.
SELECT * FROM (SELECT customer_state, count(*) AS total_claims, count(*) FILTER (WHERE claim_status = 'SETTLED') AS settled_claims,
  CAST(count(*) FILTER (WHERE claim_status = 'SETTLED') * 100 AS DOUBLE) / count(*) AS settlement_rate FROM fact_claims GROUP BY customer_state)
