-- Reference result of fact_claims, over the cleaned-table CTEs.
SELECT * FROM (SELECT * FROM fact_claims)
