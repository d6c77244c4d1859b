-- Reference result of ingest_landing_zone, parsing the landing-zone lines.
SELECT * FROM (WITH files AS (SELECT file_path, min(file_time) AS file_time, count(*) FILTER (WHERE line_no > 1) AS data_lines,
                       regexp_extract(file_path, '[^/]*$') AS name FROM landing_lines GROUP BY file_path),
  aliases(feed, alias) AS (VALUES ('claims', 'claims'), ('customers', 'customrs'), ('customers', 'customers'), ('fnol', 'fnol'),
                                  ('payments', 'paymnts'), ('payments', 'payments'), ('policies', 'policies'),
                                  ('vehicles', 'vehiclees'), ('vehicles', 'vehicles')),
  routed AS (SELECT DISTINCT f.file_path, a.feed FROM files f JOIN aliases a ON suffix(f.name, '.csv') AND contains(f.name, a.alias)),
  hdr AS (SELECT file_path, string_split(line, ',') AS header FROM landing_lines
          WHERE line_no = 1 AND file_path IN (SELECT file_path FROM routed)),
  parsed AS (SELECT l.file_path, l.line_no, l.line, l.file_time, h.header,
               regexp_full_match(l.line, '^(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)(?:,(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?))*$') AS quoted_ok,
               list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1),
                              lambda t: CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:-2], '""', '"') ELSE t END) AS fields
             FROM landing_lines l JOIN hdr h USING (file_path) WHERE l.line_no > 1),
  checked AS (SELECT *, CASE WHEN NOT quoted_ok THEN 'open_quote' WHEN len(fields) <> len(header) THEN 'field_count' END AS problem FROM parsed),
  names(feed) AS (VALUES ('claims'), ('customers'), ('fnol'), ('payments'), ('policies'), ('vehicles')),
  per_file AS (SELECT r.feed, count(DISTINCT r.file_path) AS files FROM routed r GROUP BY r.feed),
  per_line AS (SELECT r.feed, count(*) FILTER (WHERE c.problem IS NULL) AS rows, count(*) FILTER (WHERE c.problem IS NOT NULL) AS bad_lines
               FROM checked c JOIN routed r USING (file_path) GROUP BY r.feed)
  SELECT n.feed, CAST(COALESCE(f.files, 0) AS BIGINT) AS files, CAST(COALESCE(l.rows, 0) AS BIGINT) AS rows,
         CAST(COALESCE(l.bad_lines, 0) AS BIGINT) AS bad_lines
  FROM names n LEFT JOIN per_file f USING (feed) LEFT JOIN per_line l USING (feed))
