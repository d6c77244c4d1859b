-- Reference result of silver_fnol, over the cleaned-table CTEs.
SELECT * FROM (SELECT *, now() AS ingestion_timestamp FROM silver_fnol)
