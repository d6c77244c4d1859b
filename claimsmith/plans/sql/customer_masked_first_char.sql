-- Reference result of customer_masked_first_char, over the cleaned-table CTEs.
SELECT * FROM (SELECT customer_id, CASE WHEN name_clean IS NULL THEN NULL ELSE substr(name_clean, 1, 1) || '***' END AS customer_name, CASE WHEN city_clean IS NULL THEN NULL ELSE substr(city_clean, 1, 1) || '***' END AS city, state_clean AS state, risk_category FROM silver_customers)
