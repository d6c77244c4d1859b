-- Claims released level by level, each group of traits shared by at least ten customers.
SELECT * FROM (WITH
l0 AS (SELECT * FROM fact_claims WHERE customer_id IS NOT NULL),
w1 AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY claim_year, customer_state, risk_category, claim_quarter, city) AS n FROM l0),
w2 AS (SELECT * REPLACE (count(DISTINCT customer_id) OVER (PARTITION BY claim_year, customer_state, risk_category, claim_quarter) AS n) FROM w1 WHERE n < 10),
w3 AS (SELECT * REPLACE (count(DISTINCT customer_id) OVER (PARTITION BY claim_year, customer_state, risk_category) AS n) FROM w2 WHERE n < 10),
w4 AS (SELECT * REPLACE (count(DISTINCT customer_id) OVER (PARTITION BY claim_year, customer_state) AS n) FROM w3 WHERE n < 10),
w5 AS (SELECT * REPLACE (count(DISTINCT customer_id) OVER (PARTITION BY claim_year) AS n) FROM w4 WHERE n < 10),
released AS (SELECT 1 AS level, * FROM w1 UNION ALL SELECT 2, * FROM w2 UNION ALL SELECT 3, * FROM w3 UNION ALL SELECT 4, * FROM w4 UNION ALL SELECT 5, * FROM w5)
SELECT level, CASE WHEN level < 2 THEN city END AS city, CASE WHEN level < 5 THEN customer_state END AS customer_state,
  CASE WHEN level < 4 THEN risk_category END AS risk_category, claim_year, CASE WHEN level < 3 THEN claim_quarter END AS claim_quarter,
  claim_status, CAST(sign(claim_amount) * ((CAST(abs(claim_amount) * 100 AS BIGINT) + 5000) // 10000) * 100 AS BIGINT) AS claim_amount
FROM released WHERE n >= 10)
