-- Reference result of schema_drift_report, over the landing-zone lines.
SELECT * FROM (WITH files AS (SELECT file_path, min(file_time) AS file_time, count(*) FILTER (WHERE line_no > 1) AS data_lines,
                       regexp_extract(file_path, '[^/]*$') AS name FROM landing_lines GROUP BY file_path),
  aliases(feed, alias) AS (VALUES ('claims', 'claims'), ('customers', 'customrs'), ('customers', 'customers'), ('fnol', 'fnol'),
                                  ('payments', 'paymnts'), ('payments', 'payments'), ('policies', 'policies'),
                                  ('vehicles', 'vehiclees'), ('vehicles', 'vehicles')),
  routed AS (SELECT DISTINCT f.file_path, a.feed, f.file_time, f.data_lines FROM files f JOIN aliases a
             ON suffix(f.name, '.csv') AND contains(f.name, a.alias)),
  hdr AS (SELECT file_path, string_split(line, ',') AS header FROM landing_lines WHERE line_no = 1),
  named AS (SELECT DISTINCT feed, file_path, file_time, column_name FROM (
              SELECT r.feed, r.file_path, r.file_time, unnest(h.header) AS column_name FROM routed r JOIN hdr h USING (file_path))),
  tot AS (SELECT feed, count(*) AS n FROM routed GROUP BY feed)
  SELECT n.feed, n.column_name, arg_min(n.file_path, (n.file_time, n.file_path)) AS first_file, count(*) AS files_with,
         max(t.n) - count(*) AS files_without
  FROM named n JOIN tot t USING (feed) GROUP BY n.feed, n.column_name)
