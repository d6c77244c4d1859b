-- Reference result of gold_customer_masked, over the cleaned-table CTEs.
SELECT * FROM (SELECT customer_id, CASE WHEN name_clean IS NULL THEN NULL ELSE substr(name_clean, 1, 1) || repeat('*', CAST(greatest(length(name_clean) - 1, 0) AS BIGINT)) END AS customer_name, CASE WHEN city_clean IS NULL THEN NULL ELSE substr(city_clean, 1, 1) || repeat('*', CAST(greatest(length(city_clean) - 1, 0) AS BIGINT)) END AS city, state_clean AS state, risk_category, now() AS ingestion_timestamp FROM silver_customers)
