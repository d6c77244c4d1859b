-- Reference result of customer_concentration, over the cleaned-table CTEs.
SELECT * FROM (WITH per_policy AS (SELECT policy_id, count(*) AS n, sum(claim_amount_clean) AS amount FROM silver_claims GROUP BY policy_id),
  held AS (SELECT p.customer_id, count(*) AS policies, sum(p.premium_amount_clean) AS total_premium,
      CAST(COALESCE(sum(n), 0) AS BIGINT) AS claims, COALESCE(sum(amount), 0) AS total_claim_amount
    FROM silver_policies p LEFT JOIN per_policy c ON c.policy_id = p.policy_id GROUP BY p.customer_id),
  totals AS (SELECT (SELECT count(*) FROM silver_claims) AS all_claims, (SELECT sum(total_premium) FROM held) AS all_premium)
  SELECT customer_id, policies, total_premium, claims, total_claim_amount,
    CASE WHEN all_claims > 0 THEN claims / all_claims END AS claim_share,
    CASE WHEN all_premium > 0 THEN CAST(total_premium AS DOUBLE) / CAST(all_premium AS DOUBLE) END AS premium_share,
    row_number() OVER (ORDER BY claims DESC, customer_id) AS claim_rank,
    row_number() OVER (ORDER BY total_premium DESC, customer_id) AS premium_rank,
    CASE WHEN all_claims > 0 THEN CAST(sum(claims) OVER (ORDER BY claims DESC, customer_id) AS DOUBLE) / all_claims END AS cumulative_claim_share
  FROM held, totals)
