-- Reference result of settlement_rate_kpi_mv, over the cleaned-table CTEs.
SELECT * FROM (SELECT metric, value FROM (
  SELECT 1 AS o, 'Total Claims' AS metric, CAST(count(*) AS DOUBLE) AS value FROM fact_claims
  UNION ALL SELECT 2, 'Settled Claims', CAST(count(*) FILTER (WHERE claim_status = 'SETTLED') AS DOUBLE) FROM fact_claims
  UNION ALL SELECT 3, 'Settlement Rate %', CASE WHEN count(*) > 0 THEN round_even(count(*) FILTER (WHERE claim_status = 'SETTLED') / count(*) * 100, 2) ELSE 0.0 END FROM fact_claims)
  ORDER BY o)
