-- Customers tied by claims for one vehicle and loss day, by following ties from every customer.
SELECT * FROM (WITH RECURSIVE vehicle AS (
  SELECT claim_id, vehicle_id FROM claim_vehicle_feed WHERE claim_id IS NOT NULL AND vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY file_time, file_name, line_no) = 1),
used AS (SELECT claim_id, customer_id, vehicle_id, claim_date_clean AS day, claim_amount_clean AS amount
  FROM silver_claims JOIN silver_policies USING (policy_id) JOIN vehicle USING (claim_id) WHERE claim_date_clean IS NOT NULL),
tie AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM used a JOIN used b USING (vehicle_id, day) WHERE a.customer_id <> b.customer_id),
reach AS (SELECT a, b FROM tie UNION SELECT reach.a, tie.b FROM reach JOIN tie ON tie.a = reach.b),
ring AS (SELECT a AS customer_id, min(b) AS ring_id FROM reach GROUP BY a),
making AS (SELECT * FROM used u WHERE EXISTS (SELECT 1 FROM used o WHERE o.vehicle_id = u.vehicle_id AND o.day = u.day AND o.customer_id <> u.customer_id)),
totals AS (SELECT ring_id, count(DISTINCT customer_id) AS ring_customers, count(*) AS ring_claims, CAST(sum(amount) AS DECIMAL(22,2)) AS ring_amount
  FROM making JOIN ring USING (customer_id) GROUP BY ring_id)
SELECT customer_id, ring_id, (SELECT count(*) FROM tie WHERE a = customer_id) AS ties, ring_customers, ring_claims, ring_amount
FROM ring JOIN totals USING (ring_id))
