-- Reference result of current_policy_snapshot, over the cleaned-table CTEs.
SELECT * FROM (SELECT policy_id, customer_id, premium_amount_clean, status, last_updated_clean, file_time FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY file_time DESC, file_name DESC, line_no DESC) AS rn FROM (SELECT policy_id, customer_id, file_time, file_name, line_no,
    CAST(COALESCE(CASE WHEN regexp_matches(premium_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                       THEN TRY_CAST(trim(premium_amount) AS DECIMAL(10,2)) END, 0) AS DECIMAL(10,2)) AS premium_amount_clean,
    COALESCE(status, 'UNKNOWN') AS status,
    CASE WHEN regexp_matches(last_updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
         THEN TRY_CAST(replace(last_updated, 'T', ' ') AS TIMESTAMP) END AS last_updated_clean
  FROM policy_feed WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL)) WHERE rn = 1)
