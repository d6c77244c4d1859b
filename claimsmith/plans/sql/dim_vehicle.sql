-- Reference result of dim_vehicle, over the cleaned-table CTEs.
SELECT * FROM (SELECT *, now() AS ingestion_timestamp FROM silver_vehicles)
