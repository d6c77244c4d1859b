-- Reference result of route_landing_files, over the landing-zone lines.
SELECT * FROM (WITH files AS (SELECT file_path, min(file_time) AS file_time, count(*) FILTER (WHERE line_no > 1) AS data_lines,
                       regexp_extract(file_path, '[^/]*$') AS name FROM landing_lines GROUP BY file_path),
  aliases(feed, alias) AS (VALUES ('claims', 'claims'), ('customers', 'customrs'), ('customers', 'customers'), ('fnol', 'fnol'),
                                  ('payments', 'paymnts'), ('payments', 'payments'), ('policies', 'policies'),
                                  ('vehicles', 'vehiclees'), ('vehicles', 'vehicles')),
  routed AS (SELECT DISTINCT f.file_path, a.feed, f.file_time, f.data_lines FROM files f JOIN aliases a
             ON suffix(f.name, '.csv') AND contains(f.name, a.alias)) SELECT file_path, feed, file_time, CAST(data_lines AS BIGINT) AS data_lines FROM routed)
