-- Reference result of fact_claims_at_landing, over the cleaned-table CTEs.
SELECT * FROM (WITH policy_versions AS (
SELECT * FROM (WITH pc AS (SELECT policy_id, customer_id, file_time, file_name, line_no,
    CAST(COALESCE(CASE WHEN regexp_matches(premium_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                       THEN TRY_CAST(trim(premium_amount) AS DECIMAL(10,2)) END, 0) AS DECIMAL(10,2)) AS premium_amount_clean,
    COALESCE(status, 'UNKNOWN') AS status,
    CASE WHEN regexp_matches(last_updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
         THEN TRY_CAST(replace(last_updated, 'T', ' ') AS TIMESTAMP) END AS last_updated_clean
  FROM policy_feed WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL),
  per_seq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id, file_time ORDER BY file_name DESC, line_no DESC) AS rn FROM pc) WHERE rn = 1),
  flagged AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
                        OR premium_amount_clean IS DISTINCT FROM lag(premium_amount_clean) OVER w
                        OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS opens
              FROM per_seq WINDOW w AS (PARTITION BY policy_id ORDER BY file_time)),
  numbered AS (SELECT *, sum(opens) OVER (PARTITION BY policy_id ORDER BY file_time) AS v FROM flagged),
  versions AS (SELECT policy_id, v, min(file_time) AS valid_from, arg_max(last_updated_clean, file_time) AS last_updated_clean,
                      arg_min(customer_id, file_time) AS customer_id, arg_min(premium_amount_clean, file_time) AS premium_amount_clean,
                      arg_min(status, file_time) AS status
               FROM numbered GROUP BY policy_id, v)
  SELECT policy_id, customer_id, premium_amount_clean, status, last_updated_clean, valid_from,
         lead(valid_from) OVER (PARTITION BY policy_id ORDER BY valid_from) AS valid_to FROM versions)
),
customer_versions AS (
SELECT * FROM (WITH ch AS (SELECT customer_id, file_time, file_name, line_no,
    COALESCE(trim(name, ' '), 'UNKNOWN') AS name_clean, COALESCE(trim(city, ' '), 'UNKNOWN') AS city_clean,
    COALESCE(upper(trim(state, ' ')), 'UNKNOWN') AS state_clean, COALESCE(risk_category, 'MEDIUM') AS risk_category
  FROM customer_feed WHERE customer_id IS NOT NULL),
  per_seq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, file_time ORDER BY file_name DESC, line_no DESC) AS rn FROM ch) WHERE rn = 1),
  flagged AS (SELECT *, row_number() OVER w AS k, lag(name_clean) OVER w AS p1, lag(city_clean) OVER w AS p2,
                     lag(state_clean) OVER w AS p3, lag(risk_category) OVER w AS p4
              FROM per_seq WINDOW w AS (PARTITION BY customer_id ORDER BY file_time)),
  opened AS (SELECT * FROM flagged WHERE k = 1 OR name_clean IS DISTINCT FROM p1 OR city_clean IS DISTINCT FROM p2
                                      OR state_clean IS DISTINCT FROM p3 OR risk_category IS DISTINCT FROM p4)
  SELECT customer_id, name_clean, city_clean, state_clean, risk_category, file_time AS valid_from,
         lead(file_time) OVER (PARTITION BY customer_id ORDER BY file_time) AS valid_to FROM opened)
)
  SELECT c.claim_id, c.policy_id, c.file_time AS landed_at, c.claim_amount_clean AS claim_amount, c.claim_status, p.customer_id,
    p.premium_amount_clean AS premium_amount, p.status AS policy_status, u.risk_category, u.name_clean AS customer_name,
    u.city_clean AS city, u.state_clean AS customer_state
  FROM silver_claims c
  LEFT JOIN policy_versions p ON p.policy_id = c.policy_id AND p.valid_from <= c.file_time AND (p.valid_to IS NULL OR p.valid_to > c.file_time)
  LEFT JOIN customer_versions u ON u.customer_id = p.customer_id AND u.valid_from <= c.file_time AND (u.valid_to IS NULL OR u.valid_to > c.file_time))
