-- Reference result of avg_payment_per_claim_kpi_mv, over the cleaned-table CTEs.
SELECT * FROM (WITH links AS (SELECT * FROM (SELECT payment_id, claim_id, row_number() OVER (PARTITION BY payment_id ORDER BY file_time, file_name, line_no) AS rn
    FROM payment_claim_feed WHERE payment_id IS NOT NULL AND claim_id IS NOT NULL) WHERE rn = 1)
  SELECT c.claim_id, count(*) AS payments, sum(p.amount_clean) AS total_payment, CAST(sum(p.amount_clean) AS DOUBLE) / count(*) AS avg_payment
  FROM silver_claims c JOIN links l ON l.claim_id = c.claim_id JOIN silver_payments p ON p.payment_id = l.payment_id
  GROUP BY c.claim_id)
