-- Reference result of gold_base_mv, over the cleaned-table CTEs.
SELECT * FROM (SELECT * FROM fact_claims)
