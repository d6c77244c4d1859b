-- Reference result of streaming_unanswered_notices, over the cleaned-table CTEs.
SELECT * FROM (WITH links AS (SELECT event_id, claim_id, file_time, row_number() OVER (PARTITION BY event_id ORDER BY file_time, file_name, line_no) AS rn
    FROM notice_claim_feed WHERE event_id IS NOT NULL AND claim_id IS NOT NULL),
  latest AS (SELECT max(file_time) AS latest FROM (SELECT file_time FROM fnol_feed UNION ALL SELECT file_time FROM notice_claim_feed UNION ALL SELECT file_time FROM claim_feed)),
  notices AS (SELECT f.event_id, f.event_type, w.file_time AS noticed_at, w.file_time + INTERVAL 720 HOUR AS deadline, l.claim_id,
      CASE WHEN c.file_time IS NOT NULL THEN greatest(c.file_time, l.file_time) END AS answered_at
    FROM silver_fnol f JOIN fnol_w w USING (event_id) LEFT JOIN links l ON l.event_id = f.event_id AND l.rn = 1 LEFT JOIN silver_claims c ON c.claim_id = l.claim_id)
  SELECT notices.* FROM notices, latest WHERE deadline < latest AND (answered_at IS NULL OR answered_at > deadline))
