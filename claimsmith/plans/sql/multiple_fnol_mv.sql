-- Reference result of multiple_fnol_mv, over the cleaned-table CTEs.
SELECT * FROM (WITH links AS (SELECT * FROM (SELECT event_id, claim_id, row_number() OVER (PARTITION BY event_id ORDER BY file_time, file_name, line_no) AS rn
    FROM notice_claim_feed WHERE event_id IS NOT NULL AND claim_id IS NOT NULL) WHERE rn = 1)
  SELECT c.claim_id, count(*) AS notices, min(f.event_time_clean) AS first_event_time, max(f.event_time_clean) AS last_event_time
  FROM silver_claims c JOIN links l ON l.claim_id = c.claim_id JOIN silver_fnol f ON f.event_id = l.event_id
  GROUP BY c.claim_id HAVING count(*) > 1)
