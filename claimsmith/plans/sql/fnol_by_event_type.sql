-- Reference result of fnol_by_event_type, over the cleaned-table CTEs.
SELECT * FROM (SELECT event_type, count(*) AS notices, count(event_time_clean) AS timed_notices,
  min(event_time_clean) AS first_event_time, max(event_time_clean) AS last_event_time FROM silver_fnol GROUP BY event_type)
