-- Shared CTEs: the six cleaned tables computed from the raw feed tables.
-- Included at the top of each reference query that needs them.
claims_w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY file_time, file_name, line_no) AS rn
    FROM claim_feed WHERE claim_id IS NOT NULL AND policy_id IS NOT NULL) WHERE rn = 1),
silver_claims AS (
  SELECT claim_id, policy_id,
    CAST(COALESCE(CASE WHEN regexp_matches(claim_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                       THEN TRY_CAST(trim(claim_amount) AS DECIMAL(12,2)) END, 0) AS DECIMAL(12,2)) AS claim_amount_clean,
    COALESCE(claim_status, 'UNKNOWN') AS claim_status,
    CASE WHEN regexp_matches(claim_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
         THEN TRY_CAST(substr(claim_date, 1, 10) AS DATE) END AS claim_date_clean,
    file_time
  FROM claims_w),
customers_w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_time, file_name, line_no) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1),
silver_customers AS (
  SELECT customer_id,
    COALESCE(trim(name, ' '), 'UNKNOWN') AS name_clean,
    COALESCE(trim(city, ' '), 'UNKNOWN') AS city_clean,
    COALESCE(upper(trim(state, ' ')), 'UNKNOWN') AS state_clean,
    COALESCE(risk_category, 'MEDIUM') AS risk_category
  FROM customers_w),
fnol_w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_time, file_name, line_no) AS rn
    FROM fnol_feed WHERE event_id IS NOT NULL) WHERE rn = 1),
silver_fnol AS (
  SELECT event_id,
    CASE WHEN regexp_matches(event_time, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}$')
         THEN TRY_CAST(substr(event_time, 7, 4) || '-' || substr(event_time, 4, 2) || '-' || substr(event_time, 1, 2)
                       || ' ' || substr(event_time, 12, 5) || ':00' AS TIMESTAMP) END AS event_time_clean,
    COALESCE(event_type, 'UNKNOWN') AS event_type,
    COALESCE(description, 'NO DESCRIPTION') AS description
  FROM fnol_w),
payments_w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY file_time, file_name, line_no) AS rn
    FROM payment_feed WHERE payment_id IS NOT NULL) WHERE rn = 1),
silver_payments AS (
  SELECT payment_id,
    CAST(COALESCE(CASE WHEN regexp_matches(amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                       THEN TRY_CAST(trim(amount) AS DECIMAL(10,2)) END, 0) AS DECIMAL(10,2)) AS amount_clean
  FROM payments_w),
policies_w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY file_time, file_name, line_no) AS rn
    FROM policy_feed WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL) WHERE rn = 1),
silver_policies AS (
  SELECT policy_id, customer_id,
    CAST(COALESCE(CASE WHEN regexp_matches(premium_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                       THEN TRY_CAST(trim(premium_amount) AS DECIMAL(10,2)) END, 0) AS DECIMAL(10,2)) AS premium_amount_clean,
    COALESCE(status, 'UNKNOWN') AS status,
    CASE WHEN regexp_matches(last_updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
         THEN TRY_CAST(replace(last_updated, 'T', ' ') AS TIMESTAMP) END AS last_updated_clean,
    file_time
  FROM policies_w),
vehicles_w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY file_time, file_name, line_no) AS rn
    FROM vehicle_feed WHERE vehicle_id IS NOT NULL) WHERE rn = 1),
silver_vehicles AS (
  SELECT vehicle_id,
    COALESCE(vehicle_type, 'OTHER') AS vehicle_type,
    COALESCE(trim(brand, ' '), 'UNKNOWN') AS brand_clean,
    COALESCE(trim(model, ' '), 'UNKNOWN') AS model_clean,
    COALESCE(CASE WHEN regexp_matches(year, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(year) AS INTEGER) END, 0) AS year_clean
  FROM vehicles_w),
fact_claims AS (
  SELECT c.claim_id, c.policy_id, p.customer_id, c.claim_amount_clean AS claim_amount, c.claim_status,
    c.claim_date_clean AS claim_date, p.premium_amount_clean AS premium_amount, p.status AS policy_status,
    u.risk_category, u.name_clean AS customer_name, u.city_clean AS city, u.state_clean AS customer_state,
    CAST(year(c.claim_date_clean) AS INTEGER) AS claim_year, CAST(month(c.claim_date_clean) AS INTEGER) AS claim_month,
    CAST(quarter(c.claim_date_clean) AS INTEGER) AS claim_quarter,
    CAST(dayofweek(c.claim_date_clean) + 1 AS INTEGER) AS claim_dayofweek
  FROM silver_claims c
  LEFT JOIN silver_policies p ON c.policy_id = p.policy_id
  LEFT JOIN silver_customers u ON p.customer_id = u.customer_id)
