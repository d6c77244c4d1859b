-- Reference result of approx_policies_by_status, over the cleaned-table CTEs.
SELECT * FROM (SELECT policy_status, count(DISTINCT policy_id) AS total_policies FROM fact_claims GROUP BY policy_status)
