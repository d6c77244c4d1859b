-- Reference result of claim_lifecycle, over the cleaned-table CTEs.
SELECT * FROM (WITH sent AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY file_time DESC, file_name DESC, line_no DESC) AS newest
    FROM claim_feed WHERE claim_id IS NOT NULL AND policy_id IS NOT NULL),
  settled AS (SELECT claim_id, min(file_time) AS settled_at FROM sent WHERE claim_status = 'SETTLED' GROUP BY claim_id),
  latest AS (SELECT claim_id, COALESCE(claim_status, 'UNKNOWN') AS current_status,
      CAST(COALESCE(CASE WHEN regexp_matches(claim_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(claim_amount) AS DECIMAL(12,2)) END, 0) AS DECIMAL(12,2)) AS current_amount
    FROM sent WHERE newest = 1),
  notice_links AS (SELECT event_id, claim_id, row_number() OVER (PARTITION BY event_id ORDER BY file_time, file_name, line_no) AS rn
    FROM notice_claim_feed WHERE event_id IS NOT NULL AND claim_id IS NOT NULL),
  payment_links AS (SELECT payment_id, claim_id, row_number() OVER (PARTITION BY payment_id ORDER BY file_time, file_name, line_no) AS rn
    FROM payment_claim_feed WHERE payment_id IS NOT NULL AND claim_id IS NOT NULL),
  noticed AS (SELECT l.claim_id, count(*) AS notices, min(f.event_time_clean) AS first_event_time
    FROM notice_links l JOIN silver_fnol f USING (event_id) WHERE l.rn = 1 GROUP BY l.claim_id),
  paid AS (SELECT l.claim_id, count(*) AS payments, sum(p.amount_clean) AS paid, min(w.file_time) AS first_paid_at, max(w.file_time) AS last_paid_at
    FROM payment_links l JOIN silver_payments p USING (payment_id) JOIN payments_w w USING (payment_id) WHERE l.rn = 1 GROUP BY l.claim_id)
  SELECT c.claim_id, c.claim_date_clean AS loss_date, n.first_event_time, c.file_time AS landed_at, s.settled_at, t.current_status, t.current_amount,
    COALESCE(n.notices, 0) AS notices, COALESCE(p.payments, 0) AS payments, CAST(COALESCE(p.paid, 0) AS DECIMAL(20,2)) AS paid,
    p.first_paid_at, p.last_paid_at, CAST(t.current_amount - COALESCE(p.paid, 0) AS DECIMAL(21,2)) AS outstanding
  FROM silver_claims c JOIN latest t USING (claim_id) LEFT JOIN settled s USING (claim_id) LEFT JOIN noticed n USING (claim_id) LEFT JOIN paid p USING (claim_id))
