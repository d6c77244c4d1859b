-- Reference result of kpi_customers_by_state_mv, over the cleaned-table CTEs.
SELECT * FROM (SELECT customer_state, count(customer_id) AS total_customers,
  count(*) FILTER (WHERE risk_category = 'HIGH') AS high_risk_customers,
  count(*) FILTER (WHERE risk_category = 'MEDIUM') AS medium_risk_customers,
  count(*) FILTER (WHERE risk_category = 'LOW') AS low_risk_customers
  FROM (SELECT DISTINCT customer_id, customer_state, risk_category FROM fact_claims)
  GROUP BY customer_state ORDER BY total_customers DESC)
