-- Reference result of repeat_claims_mv, over the cleaned-table CTEs.
SELECT * FROM (SELECT customer_id, count(claim_id) AS claim_count FROM fact_claims GROUP BY customer_id HAVING count(claim_id) > 1 ORDER BY claim_count DESC)
