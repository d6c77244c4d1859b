-- Reference result of policy_kpi_mv, over the cleaned-table CTEs.
-- The ratio is rounded half up (away from zero) to 4 places in exact integer arithmetic:
-- DuckDB divides decimals in double precision, which misplaces exact ties such as 26.85115.
SELECT policy_id, total_claim_amount, premium_amount,
  CAST(CASE WHEN premium_amount > 0
            THEN CAST(sign(tc) * ((2 * abs(tc) * 10000 + pc) // (2 * pc)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4))
            ELSE 0 END AS DECIMAL(27,4)) AS policy_claim_ratio
FROM (SELECT policy_id, total_claim_amount, premium_amount,
             CAST(total_claim_amount * 100 AS HUGEINT) AS tc, CAST(premium_amount * 100 AS HUGEINT) AS pc
      FROM (SELECT policy_id, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claim_amount, max(premium_amount) AS premium_amount
            FROM fact_claims GROUP BY policy_id))
ORDER BY policy_claim_ratio DESC
