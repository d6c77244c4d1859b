-- Reference result of kpi_premium_by_risk_category_mv, over the cleaned-table CTEs.
SELECT * FROM (SELECT risk_category, CAST(sum(premium_amount) AS DECIMAL(20,2)) AS total_premium, count(policy_id) AS total_policies,
  CAST(round(avg(premium_amount), 6) AS DECIMAL(14,6)) AS avg_premium, CAST(round(CAST(round(avg(premium_amount), 6) AS DECIMAL(14,6)), 2) AS DECIMAL(11,2)) AS avg_premium_rounded
  FROM (SELECT DISTINCT policy_id, risk_category, premium_amount FROM fact_claims)
  GROUP BY risk_category ORDER BY total_premium DESC NULLS LAST)
