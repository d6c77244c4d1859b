-- Reference result of approx_customers_by_state, over the cleaned-table CTEs.
SELECT * FROM (SELECT customer_state, count(DISTINCT customer_id) AS total_customers FROM fact_claims GROUP BY customer_state)
