-- Reference result of feed_row_accounting, over the cleaned-table CTEs.
SELECT * FROM (SELECT 'claim_feed' AS feed, count(*) AS raw_rows, count(*) FILTER (WHERE NOT (claim_id IS NOT NULL AND policy_id IS NOT NULL)) AS null_key_rows,
      count(*) - count(*) FILTER (WHERE NOT (claim_id IS NOT NULL AND policy_id IS NOT NULL)) - (SELECT count(DISTINCT claim_id) FROM claim_feed WHERE claim_id IS NOT NULL AND policy_id IS NOT NULL) AS duplicate_rows,
      (SELECT count(DISTINCT claim_id) FROM claim_feed WHERE claim_id IS NOT NULL AND policy_id IS NOT NULL) AS cleaned_rows FROM claim_feed
  UNION ALL SELECT 'customer_feed' AS feed, count(*) AS raw_rows, count(*) FILTER (WHERE NOT (customer_id IS NOT NULL)) AS null_key_rows,
      count(*) - count(*) FILTER (WHERE NOT (customer_id IS NOT NULL)) - (SELECT count(DISTINCT customer_id) FROM customer_feed WHERE customer_id IS NOT NULL) AS duplicate_rows,
      (SELECT count(DISTINCT customer_id) FROM customer_feed WHERE customer_id IS NOT NULL) AS cleaned_rows FROM customer_feed
  UNION ALL SELECT 'fnol_feed' AS feed, count(*) AS raw_rows, count(*) FILTER (WHERE NOT (event_id IS NOT NULL)) AS null_key_rows,
      count(*) - count(*) FILTER (WHERE NOT (event_id IS NOT NULL)) - (SELECT count(DISTINCT event_id) FROM fnol_feed WHERE event_id IS NOT NULL) AS duplicate_rows,
      (SELECT count(DISTINCT event_id) FROM fnol_feed WHERE event_id IS NOT NULL) AS cleaned_rows FROM fnol_feed
  UNION ALL SELECT 'payment_feed' AS feed, count(*) AS raw_rows, count(*) FILTER (WHERE NOT (payment_id IS NOT NULL)) AS null_key_rows,
      count(*) - count(*) FILTER (WHERE NOT (payment_id IS NOT NULL)) - (SELECT count(DISTINCT payment_id) FROM payment_feed WHERE payment_id IS NOT NULL) AS duplicate_rows,
      (SELECT count(DISTINCT payment_id) FROM payment_feed WHERE payment_id IS NOT NULL) AS cleaned_rows FROM payment_feed
  UNION ALL SELECT 'policy_feed' AS feed, count(*) AS raw_rows, count(*) FILTER (WHERE NOT (policy_id IS NOT NULL AND customer_id IS NOT NULL)) AS null_key_rows,
      count(*) - count(*) FILTER (WHERE NOT (policy_id IS NOT NULL AND customer_id IS NOT NULL)) - (SELECT count(DISTINCT policy_id) FROM policy_feed WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL) AS duplicate_rows,
      (SELECT count(DISTINCT policy_id) FROM policy_feed WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL) AS cleaned_rows FROM policy_feed
  UNION ALL SELECT 'vehicle_feed' AS feed, count(*) AS raw_rows, count(*) FILTER (WHERE NOT (vehicle_id IS NOT NULL)) AS null_key_rows,
      count(*) - count(*) FILTER (WHERE NOT (vehicle_id IS NOT NULL)) - (SELECT count(DISTINCT vehicle_id) FROM vehicle_feed WHERE vehicle_id IS NOT NULL) AS duplicate_rows,
      (SELECT count(DISTINCT vehicle_id) FROM vehicle_feed WHERE vehicle_id IS NOT NULL) AS cleaned_rows FROM vehicle_feed)
