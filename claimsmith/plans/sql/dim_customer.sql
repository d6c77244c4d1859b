-- Reference result of dim_customer, over the cleaned-table CTEs.
SELECT * FROM (SELECT *, now() AS ingestion_timestamp FROM silver_customers)
