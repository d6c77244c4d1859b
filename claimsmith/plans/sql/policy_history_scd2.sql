-- Reference result of policy_history_scd2, over the cleaned-table CTEs.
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
