-- Reference result of current_customer_snapshot, over the cleaned-table CTEs.
SELECT * FROM (SELECT customer_id, name_clean, city_clean, state_clean, risk_category, valid_from FROM (WITH ch AS (SELECT customer_id, file_time, file_name, line_no,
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
         lead(file_time) OVER (PARTITION BY customer_id ORDER BY file_time) AS valid_to FROM opened) WHERE valid_to IS NULL)
