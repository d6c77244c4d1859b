-- Reference result of fnol_conversion_kpi_mv, over the cleaned-table CTEs.
SELECT * FROM (WITH links AS (SELECT * FROM (SELECT event_id, claim_id, row_number() OVER (PARTITION BY event_id ORDER BY file_time, file_name, line_no) AS rn
    FROM notice_claim_feed WHERE event_id IS NOT NULL AND claim_id IS NOT NULL) WHERE rn = 1)
  SELECT count(*) AS notices, count(c.claim_id) AS converted_notices, count(c.claim_id) / count(*) AS conversion_rate
  FROM silver_fnol f LEFT JOIN links l ON l.event_id = f.event_id LEFT JOIN silver_claims c ON c.claim_id = l.claim_id)
