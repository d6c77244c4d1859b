-- Reference result of fleet_concentration, over the cleaned-table CTEs.
SELECT * FROM (SELECT policy_id, claims, claims / t.n AS claim_share, total_claim_amount,
  CASE WHEN t.a <> 0 THEN CAST(total_claim_amount AS DOUBLE) / CAST(t.a AS DOUBLE) END AS amount_share
  FROM (SELECT policy_id, count(*) AS claims, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claim_amount
        FROM fact_claims GROUP BY policy_id ORDER BY claims DESC, policy_id LIMIT 10) p,
       (SELECT count(*) AS n, sum(claim_amount) AS a FROM fact_claims) t)
