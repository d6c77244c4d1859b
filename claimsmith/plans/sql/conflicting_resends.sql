-- Reference result of conflicting_resends, over the cleaned-table CTEs.
SELECT * FROM (SELECT 'claim_feed' AS feed, CAST(claim_id AS BIGINT) AS record_key, count(DISTINCT (file_name, line_no)) AS rows,
      count(DISTINCT (claim_id, policy_id, claim_amount, claim_status, claim_date)) AS versions, arg_min(file_name, (file_time, file_name, line_no)) AS first_file
      FROM claim_feed WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(DISTINCT (claim_id, policy_id, claim_amount, claim_status, claim_date)) >= 2
  UNION ALL SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS record_key, count(DISTINCT (file_name, line_no)) AS rows,
      count(DISTINCT (customer_id, name, city, state, risk_category)) AS versions, arg_min(file_name, (file_time, file_name, line_no)) AS first_file
      FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT (customer_id, name, city, state, risk_category)) >= 2
  UNION ALL SELECT 'fnol_feed' AS feed, CAST(event_id AS BIGINT) AS record_key, count(DISTINCT (file_name, line_no)) AS rows,
      count(DISTINCT (event_id, event_time, event_type, description)) AS versions, arg_min(file_name, (file_time, file_name, line_no)) AS first_file
      FROM fnol_feed WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(DISTINCT (event_id, event_time, event_type, description)) >= 2
  UNION ALL SELECT 'payment_feed' AS feed, CAST(payment_id AS BIGINT) AS record_key, count(DISTINCT (file_name, line_no)) AS rows,
      count(DISTINCT (payment_id, amount)) AS versions, arg_min(file_name, (file_time, file_name, line_no)) AS first_file
      FROM payment_feed WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(DISTINCT (payment_id, amount)) >= 2
  UNION ALL SELECT 'policy_feed' AS feed, CAST(policy_id AS BIGINT) AS record_key, count(DISTINCT (file_name, line_no)) AS rows,
      count(DISTINCT (policy_id, customer_id, premium_amount, status, last_updated)) AS versions, arg_min(file_name, (file_time, file_name, line_no)) AS first_file
      FROM policy_feed WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING count(DISTINCT (policy_id, customer_id, premium_amount, status, last_updated)) >= 2
  UNION ALL SELECT 'vehicle_feed' AS feed, CAST(vehicle_id AS BIGINT) AS record_key, count(DISTINCT (file_name, line_no)) AS rows,
      count(DISTINCT (vehicle_id, vehicle_type, brand, model, year)) AS versions, arg_min(file_name, (file_time, file_name, line_no)) AS first_file
      FROM vehicle_feed WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(DISTINCT (vehicle_id, vehicle_type, brand, model, year)) >= 2)
