-- Reference result of silver_payments, over the cleaned-table CTEs.
SELECT * FROM (SELECT *, now() AS ingestion_timestamp FROM silver_payments)
