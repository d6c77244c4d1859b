-- Reference result of vehicle_fleet_profile, over the cleaned-table CTEs.
SELECT * FROM (SELECT vehicle_type, brand_clean, count(*) AS vehicles,
  count(*) FILTER (WHERE year_clean BETWEEN 1900 AND 2030) AS valid_year_vehicles,
  avg(CASE WHEN year_clean BETWEEN 1900 AND 2030 THEN year_clean END) AS avg_valid_year FROM silver_vehicles GROUP BY vehicle_type, brand_clean)
