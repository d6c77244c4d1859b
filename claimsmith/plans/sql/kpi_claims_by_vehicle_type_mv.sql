-- Reference result of kpi_claims_by_vehicle_type_mv, over the cleaned-table CTEs.
SELECT * FROM (WITH links AS (SELECT * FROM (SELECT claim_id, vehicle_id, row_number() OVER (PARTITION BY claim_id ORDER BY file_time, file_name, line_no) AS rn
    FROM claim_vehicle_feed WHERE claim_id IS NOT NULL AND vehicle_id IS NOT NULL) WHERE rn = 1)
  SELECT v.vehicle_type, count(*) AS total_claims, sum(c.claim_amount_clean) AS total_claim_amount
  FROM silver_claims c LEFT JOIN links l ON l.claim_id = c.claim_id LEFT JOIN silver_vehicles v ON v.vehicle_id = l.vehicle_id
  GROUP BY v.vehicle_type)
