-- Reference result of kpi_policy_status_summary_mv, over the cleaned-table CTEs.
SELECT * FROM (SELECT policy_status, count(policy_id) AS total_policies, CAST(sum(premium_amount) AS DECIMAL(20,2)) AS total_premium,
  CAST(round(avg(premium_amount), 6) AS DECIMAL(14,6)) AS avg_premium, CAST(round(CAST(round(avg(premium_amount), 6) AS DECIMAL(14,6)), 2) AS DECIMAL(11,2)) AS avg_premium_rounded
  FROM (SELECT DISTINCT policy_id, policy_status, premium_amount FROM fact_claims)
  GROUP BY policy_status ORDER BY total_policies DESC)
