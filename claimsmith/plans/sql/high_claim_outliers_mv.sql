-- Reference result of high_claim_outliers_mv, over the cleaned-table CTEs.
SELECT * FROM (SELECT claim_id, policy_id, claim_amount, customer_id, z AS z_score,
  CASE WHEN z > 3 THEN 'high' WHEN z > 2 THEN 'medium' ELSE 'low' END AS outlier_category
  FROM (SELECT f.*, CASE WHEN s.sd > 0 THEN CAST(f.claim_amount - s.mean AS DOUBLE) / s.sd END AS z
        FROM fact_claims f CROSS JOIN (SELECT CAST(round(avg(claim_amount), 6) AS DECIMAL(16,6)) AS mean,
                                              stddev_samp(CAST(claim_amount AS DOUBLE)) AS sd
                                       FROM fact_claims WHERE claim_amount IS NOT NULL) s
        WHERE f.claim_amount IS NOT NULL))
